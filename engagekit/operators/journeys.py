"""What follows a view: clicks over time and by message variation, further campaigns, and purchases at the end of a journey."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Standard deviations on each side of a 95 % confidence interval.
Z = 1.96


def click_survival(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per campaign and hour after the first view: the share of viewers who have still not clicked.

    A viewer counts from the first view to the first click after it, or to the latest
    arrival in either feed. Viewers are first counted by campaign and hour, so the
    suffix sums run over one row for each hour.
    """
    key = ["campaign_id", "user_id"]
    arrivals = impressions.select("loaded_at").unionByName(clicks.select("loaded_at"))
    end = F.lit(arrivals.agg(F.floor(F.max(F.unix_micros("loaded_at")) / 1_000_000)).first()[0]).cast("bigint")
    viewed = impressions.where(F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull())
    starts = viewed.groupBy(*key).agg(F.min("time").alias("start")).where(F.col("start") <= end)
    times = clicks.select(*key, F.col("time").alias("click")).distinct()
    after = starts.join(times, key).where(F.col("click").between(F.col("start"), end))
    first = after.groupBy(*key).agg(F.min("click").alias("click"))
    length = F.floor((F.coalesce("click", end) - F.col("start")) / 3600).alias("hours")
    ended = starts.join(first, key, "left").groupBy("campaign_id", length).agg(
        F.count(F.lit(1)).alias("ended"), F.count("click").alias("clicked")
    )
    by_hour = Window.partitionBy("campaign_id").orderBy("hours")
    later = by_hour.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    risk = ended.where(F.col("hours").isNotNull()).withColumn("at_risk", F.sum("ended").over(later))
    kept = F.product(1 - F.col("clicked") / F.col("at_risk")).over(by_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return risk.withColumn("unclicked_share", kept).where(F.col("clicked") > 0).select(
        "campaign_id", "hours", "at_risk", "clicked", "unclicked_share"
    )


def _wilson(hits, n):
    """The share, and its lower and upper limits by Wilson's score."""
    share, spread = hits / n, Z * Z / n
    middle = (share + spread / 2) / (1 + spread)
    half = Z / (1 + spread) * F.sqrt(share * (1 - share) / n + spread / (4 * n))
    return share, middle - half, middle + half


def variation_uplift(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """How much more often users of a message variation click than those of the campaign's other variations.

    A user belongs to the variation of the earliest view. Views and clicks are brought
    together in one pass by campaign and user.
    """
    known = F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull()
    view = F.when(F.col("message_variation_id").isNotNull(), F.struct("time", "id", "message_variation_id")).alias("view")
    views = impressions.where(known).select("campaign_id", "user_id", view, F.lit(False).alias("click")).where(F.col("view").isNotNull())
    no_view = F.lit(None).cast(views.schema["view"].dataType).alias("view")
    both = views.unionByName(clicks.where(known).select("campaign_id", "user_id", no_view, F.lit(True).alias("click")).distinct())
    users = both.groupBy("campaign_id", "user_id").agg(F.min("view").alias("view"), F.max("click").alias("clicked"))
    per = users.where(F.col("view").isNotNull()).groupBy("campaign_id", "view.message_variation_id").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("clicked").alias("clickers")
    )
    campaign = Window.partitionBy("campaign_id")  # one row for each variation
    others = per.select("*", *[(F.sum(c).over(campaign) - F.col(c)).alias(f"_{c}") for c in ("users", "clickers")]).where(F.col("_users") > 0)
    (p, p1, p2), (r, r1, r2) = _wilson(F.col("clickers"), F.col("users")), _wilson(F.col("_clickers"), F.col("_users"))
    return others.select(
        "campaign_id", "message_variation_id", "users", "clickers", (p - r).alias("uplift"),
        (p - r - F.sqrt((p - p1) ** 2 + (r2 - r) ** 2)).alias("lower"), (p - r + F.sqrt((p2 - p) ** 2 + (r - r1) ** 2)).alias("upper"),
    )


PURCHASE, NONE = "purchase", "none"


def moves(impressions: DataFrame, purchases: DataFrame) -> DataFrame:
    """(origin, campaign, outcome, n): steps of the users' journeys from view to view, and to their ends.

    A null origin is a journey's start. Steps to an end have no campaign, but the outcome
    PURCHASE or NONE. Users are split by day, and only the first and last events
    of their days meet in one task.
    """
    views = impressions.where(F.col("campaign_id").isNotNull()).select("user_id", "time", F.lit(0).alias("kind"), "id", "campaign_id")
    bought = purchases.select("user_id", "time", F.lit(1).alias("kind"), "id", F.lit(None).cast("string").alias("campaign_id"))
    events = views.unionByName(bought).where(F.col("user_id").isNotNull()).distinct()
    order, event = ["time", "kind", "id"], F.struct("kind", "campaign_id")
    day = Window.partitionBy("user_id", F.floor(F.col("time") / SECONDS_PER_DAY)).orderBy(*order)
    dated = events.select("*", F.lag(event).over(day).alias("before"), F.lead("kind").over(day).isNull().alias("ends_day"))
    at_edge = F.col("before").isNull() | F.col("ends_day")
    user = Window.partitionBy("user_id").orderBy(*order)
    edges = dated.where(at_edge).withColumns(
        {"before": F.coalesce("before", F.lag(event).over(user)), "is_last": F.lead("kind").over(user).isNull()}
    )
    placed = dated.where(~at_edge).withColumn("is_last", F.lit(False)).unionByName(edges)
    # The campaign viewed before, if a view came before.
    origin, is_view = F.col("before.campaign_id").alias("origin"), F.col("kind") == 0
    nowhere = F.lit(None).cast("string")
    steps = placed.where(is_view | origin.isNotNull()).select(origin, "campaign_id", F.when(~is_view, PURCHASE).alias("outcome"))
    ends = placed.where(is_view & F.col("is_last")).select(F.col("campaign_id").alias("origin"), nowhere.alias("campaign_id"), F.lit(NONE).alias("outcome"))
    return steps.unionByName(ends).groupBy("origin", "campaign_id", "outcome").agg(F.count(F.lit(1)).alias("n"))


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """Each campaign's removal effect and its share of all, from the counts of ``moves``."""
    steps = steps.astype({"n": float})
    names = sorted(steps["campaign_id"].dropna().unique())
    at = {name: i + 1 for i, name in enumerate(names)} | {None: 0}  # 0 is the start
    chance, sold = np.zeros((len(at), len(at))), np.zeros(len(at))
    total = np.zeros(len(at))
    for origin, campaign, outcome, n in steps[["origin", "campaign_id", "outcome", "n"]].itertuples(index=False):
        i = 0 if pd.isna(origin) else at[origin]
        total[i] += n
        if not pd.isna(campaign):
            chance[i, at[campaign]] += n
        elif outcome == PURCHASE:
            sold[i] += n
    visits = np.linalg.inv(np.eye(len(at)) - chance / total[:, None])
    reach = visits @ (sold / total)  # of a purchase, from each state
    # Without a campaign, all journeys that would have come to it are lost.
    lost = visits[0, 1:] / np.diag(visits)[1:] * reach[1:]
    effect = lost / reach[0] if reach[0] > 0 else np.full(len(names), np.nan)
    return pd.DataFrame({"campaign_id": names, "removal_effect": effect.round(9), "purchase_share": (effect / effect.sum()).round(9)})


def path_attribution(impressions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each campaign's share in leading users to purchases, over their whole journeys.

    Journeys form a Markov chain. A campaign's effect is the part of all purchases that
    would be missing if nobody got past it. The chain has one state for each campaign of
    the catalogue, so one task solves it. Effects are null if nobody buys.
    """
    effects = moves(impressions, purchases).groupBy().applyInPandas(removal_effects, "campaign_id string, removal_effect double, purchase_share double")
    return effects.select("campaign_id", *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in ("removal_effect", "purchase_share")])


def campaign_sequences(impressions: DataFrame, percent: int = 1) -> DataFrame:
    """Orders of two or more campaigns that at least ``percent`` % of the viewers meet them in.

    A user meets a campaign at the first view. Campaigns met at the same time have no
    order; others may lie between those of a sequence.
    """
    known = impressions.where(F.col("user_id").isNotNull() & F.col("campaign_id").isNotNull())
    met = known.groupBy("user_id", "campaign_id").agg(F.min("time").alias("time"))
    moments = met.groupBy("user_id", "time").agg(F.collect_list("campaign_id").alias("campaigns"))
    in_order = F.sort_array(F.collect_list(F.struct("time", "campaigns")))["campaigns"]
    users = moments.groupBy("user_id").agg(in_order.alias("sequence")).select("sequence").checkpoint()
    viewers = users.count()
    if not viewers:
        return users.select(F.flatten("sequence").alias("sequence"), F.lit(0).cast("bigint").alias("users"))
    # Half a user below the least number, so that rounding cannot move it.
    least = (-(-viewers * percent // 100) - 0.5) / viewers
    # No user meets more campaigns than there are, so this length is no limit.
    longest = users.agg(F.max(F.size("sequence"))).first()[0]
    search = PrefixSpan(minSupport=least, maxPatternLength=max(longest, 2), sequenceCol="sequence")
    found = search.findFrequentSequentialPatterns(users)
    ordered = (F.size("sequence") > 1) & F.forall("sequence", lambda together: F.size(together) == 1)
    return found.where(ordered).select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("users"))


# Equivalent SQL (DuckDB dialect).
CLICK_SURVIVAL_SQL = """
WITH e AS (SELECT max(epoch_us(loaded_at)) // 1000000 AS stop FROM (SELECT loaded_at FROM card_impressions UNION ALL SELECT loaded_at FROM card_clicks)),
     s AS (SELECT campaign_id, user_id, min(time) AS start FROM card_impressions
           WHERE campaign_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL HAVING min(time) <= (SELECT stop FROM e)),
     c AS (SELECT s.*, (SELECT min(k.time) FROM card_clicks AS k WHERE k.campaign_id = s.campaign_id AND k.user_id = s.user_id
                        AND k.time BETWEEN s.start AND (SELECT stop FROM e)) AS click FROM s),
     h AS (SELECT campaign_id, (coalesce(click, (SELECT stop FROM e)) - start) // 3600 AS hours, click FROM c),
     r AS (SELECT campaign_id, hours, count(click) AS clicked, (SELECT count(*) FROM h AS l WHERE l.campaign_id = h.campaign_id AND l.hours >= h.hours) AS at_risk
           FROM h GROUP BY ALL HAVING count(click) > 0)
SELECT campaign_id, hours, at_risk, clicked,
       product(1 - clicked::DOUBLE / at_risk) OVER (PARTITION BY campaign_id ORDER BY hours) AS unclicked_share
FROM r
"""

VARIATION_UPLIFT_SQL = """
WITH v AS (SELECT campaign_id, user_id, first(message_variation_id ORDER BY time, id) AS message_variation_id FROM card_impressions
           WHERE campaign_id IS NOT NULL AND user_id IS NOT NULL AND message_variation_id IS NOT NULL GROUP BY ALL),
     c AS (SELECT DISTINCT campaign_id, user_id, true AS clicked FROM card_clicks),
     n AS (SELECT campaign_id, message_variation_id, count(*) AS users, count(clicked) AS clickers
           FROM v LEFT JOIN c USING (campaign_id, user_id) GROUP BY ALL),
     o AS (SELECT a.campaign_id, a.message_variation_id, a.users, a.clickers, a.users::DOUBLE AS m, a.clickers::DOUBLE / a.users AS p,
                  sum(b.users)::DOUBLE AS k, sum(b.clickers)::DOUBLE / sum(b.users) AS r
           FROM n AS a JOIN n AS b ON a.campaign_id = b.campaign_id AND a.message_variation_id <> b.message_variation_id GROUP BY ALL),
     w AS (SELECT *, (p + 1.9208 / m) / (1 + 3.8416 / m) AS pc, 1.96 / (1 + 3.8416 / m) * sqrt(p * (1 - p) / m + 0.9604 / (m * m)) AS ph,
                  (r + 1.9208 / k) / (1 + 3.8416 / k) AS rc, 1.96 / (1 + 3.8416 / k) * sqrt(r * (1 - r) / k + 0.9604 / (k * k)) AS rh FROM o)
SELECT campaign_id, message_variation_id, users, clickers, p - r AS uplift,
       p - r - sqrt((p - (pc - ph)) ** 2 + (rc + rh - r) ** 2) AS lower, p - r + sqrt((pc + ph - p) ** 2 + (r - (rc - rh)) ** 2) AS upper
FROM w
"""
