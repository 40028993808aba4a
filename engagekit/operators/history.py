"""Weekly history of campaign popularity, as a refresh on each Sunday would have scored it.

A user counts for a campaign from the first snapshot that covers one of their rows.
So each user is reduced to that one week, and running sums give every snapshot, without
reading the feeds once for each week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import SECONDS_PER_DAY
from engagekit.operators.activity import tagged
from engagekit.operators.scoring import popularity, scale_expr


def popularity_history(clicks: DataFrame, impressions: DataFrame) -> DataFrame:
    """Campaign popularity on every Sunday (00:00 UTC), from the rows that had arrived before it.

    Snapshots run from the first Sunday after the earliest arrival to the first
    after the latest. A campaign has a row from its first arrival on; counts
    follow ``campaign_reach``. ``scaled_change`` is the change since the week before.
    """
    names = ["num_clicks", "num_impressions"]
    arrival_day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / SECONDS_PER_DAY).cast("int"))
    rows = tagged(
        dict(zip(names, (clicks, impressions))), "campaign_id", "user_id", F.next_day(arrival_day, "Sun").alias("snapshot_date")
    )
    last = rows.select(F.max("snapshot_date")).scalar()
    arrived = rows.where(F.col("campaign_id").isNotNull() & F.col("snapshot_date").isNotNull())
    first = arrived.groupBy("campaign_id", "user_id", "_feed").agg(F.min("snapshot_date").alias("snapshot_date"))
    known = F.col("user_id").isNotNull().cast("bigint")
    added = first.groupBy("campaign_id", "snapshot_date").agg(
        *[F.sum(F.when(F.col("_feed") == i, known)).alias(n) for i, n in enumerate(names)]
    )
    # From here on there is one row for each campaign and week.
    weeks = Window.partitionBy("campaign_id").orderBy("snapshot_date")
    until = F.coalesce(F.date_sub(F.lead("snapshot_date").over(weeks), 7), last).alias("_until")
    totals = added.select("campaign_id", "snapshot_date", until, *[F.sum(n).over(weeks).alias(n) for n in names])
    dates = F.sequence("snapshot_date", "_until", F.expr("INTERVAL 7 DAYS"))
    scores = popularity(totals.select(F.explode(dates).alias("snapshot_date"), "campaign_id", *names))
    snapshot = Window.partitionBy("snapshot_date")
    lo, hi = F.min("popularity").over(snapshot), F.max("popularity").over(snapshot)
    scaled = scores.withColumn("scaled_popularity", scale_expr(F.col("popularity"), lo, hi))
    return scaled.withColumn("scaled_change", F.col("scaled_popularity") - F.lag("scaled_popularity").over(weeks))


# Equivalent SQL (DuckDB dialect): every snapshot counted from all rows before it. Day 3 was a Sunday.
POPULARITY_HISTORY_SQL = """
WITH e AS (SELECT true AS click, campaign_id, user_id, epoch_us(loaded_at) / 86400000000 AS day FROM card_clicks
           UNION ALL SELECT false, campaign_id, user_id, epoch_us(loaded_at) / 86400000000 FROM card_impressions),
     w AS (SELECT unnest(range(CAST(floor((min(day) - 3) / 7) AS BIGINT) + 1, CAST(floor((max(day) - 3) / 7) AS BIGINT) + 2)) AS week FROM e),
     c AS (SELECT week, campaign_id,
                  CASE WHEN bool_or(click) THEN count(DISTINCT user_id) FILTER (WHERE click) END AS num_clicks,
                  CASE WHEN NOT bool_and(click) THEN count(DISTINCT user_id) FILTER (WHERE NOT click) END AS num_impressions
           FROM w JOIN e ON e.day < 3 + 7 * w.week WHERE campaign_id IS NOT NULL GROUP BY ALL),
     p AS (SELECT *, 2 * num_clicks + num_impressions AS popularity FROM c),
     b AS (SELECT week, min(popularity) AS lo, max(popularity) AS hi FROM p GROUP BY week),
     s AS (SELECT p.*, CASE WHEN hi > lo THEN 1.0::DOUBLE + (popularity - lo) * (99.0::DOUBLE / (hi - lo)) END AS scaled
           FROM p JOIN b USING (week))
SELECT DATE '1970-01-04' + CAST(7 * s.week AS INTEGER) AS snapshot_date, s.campaign_id, s.num_clicks, s.num_impressions,
       s.popularity, s.scaled AS scaled_popularity, s.scaled - o.scaled AS scaled_change
FROM s LEFT JOIN s AS o ON o.campaign_id = s.campaign_id AND o.week = s.week - 1
"""
