"""Engagement analytics over the feeds: de-duplication, funnels, activity.

Each operator is one or two aggregations over a tagged union of feeds, so
every feed is scanned once with only the columns it needs, repeats of a
hot key are combined map-side before the shuffle, and no join multiplies
event rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.functions.columns import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    epoch_day,
    epoch_week_start,
    normal_currency,
    normal_platform,
)
from engagekit.operators.profiles import sketch_distinct
from engagekit.operators.rollups import USER_COUNT_COLUMNS, reach

_FEED = "_feed"


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def tagged(feeds: Mapping[str, DataFrame], *columns) -> DataFrame:
    """Union of the feeds' ``columns`` with an integer feed tag, in mapping order."""
    return union_all(
        [df.select(*[F.col(c) if isinstance(c, str) else c for c in columns], F.lit(i).alias(_FEED)) for i, df in enumerate(feeds.values())]
    )


def deduplicate(df: DataFrame) -> DataFrame:
    """One row per event id.

    Rows sharing an id are whole-row copies, so removing repeated rows is
    enough. Grouping on the whole (projected) row keeps the aggregation
    hash-based; ``dropDuplicates([id])`` would carry every other column
    through a ``first()`` buffer, which forces a sort-based aggregate.
    """
    return df.distinct()


def distinct_event_counts(feeds: Mapping[str, DataFrame], key: str = "user_id", event: str = "id") -> DataFrame:
    """As ``rollups.event_counts`` but counting distinct events per feed.

    Distinct (key, event, feed) triples are formed with one shuffle, then
    counted per key (and per feed for NULL keys) with a second.
    """
    names = list(feeds)
    triples = tagged(feeds, key, event).distinct()
    null_feed = F.when(F.col(key).isNull(), F.col(_FEED)).alias("_null_feed")
    counts = [F.sum(F.when(F.col(_FEED) == i, F.lit(1).cast("bigint"))).alias(n) for i, n in enumerate(names)]
    return triples.groupBy(F.col(key), null_feed).agg(*counts).select(key, *names)


def deduplicated_user_events(sends, impressions, clicks, purchases) -> DataFrame:
    return distinct_event_counts(dict(zip(USER_COUNT_COLUMNS, (sends, impressions, clicks, purchases))))


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)


def _ratio(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den).cast("double"))


def campaign_funnel(sends: DataFrame, impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Distinct users sent, shown and clicking per campaign, with the click-through."""
    r = reach({"sent_users": sends, "viewed_users": impressions, "clicked_users": clicks})
    r = r.select("campaign_id", _zero("sent_users"), _zero("viewed_users"), _zero("clicked_users"))
    return r.withColumn("click_through", _ratio("clicked_users", "viewed_users"))


def card_engagement(sends: DataFrame, impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Distinct send, impression and click events per content card, with the click rate."""
    r = reach({"sends": sends, "impressions": impressions, "clicks": clicks}, key="content_card_id", of="id")
    r = r.select("content_card_id", _zero("sends"), _zero("impressions"), _zero("clicks"))
    return r.withColumn("click_rate", _ratio("clicks", "impressions"))


def one_sided_campaigns(campaign_reach: DataFrame) -> DataFrame:
    """Campaigns with clicks only or impressions only, and their distinct users."""
    clicks_only = F.col("num_impressions").isNull()
    one_sided = campaign_reach.where(F.col("num_clicks").isNull() != F.col("num_impressions").isNull())
    return one_sided.select(
        "campaign_id",
        F.when(clicks_only, F.lit("clicks_only")).otherwise(F.lit("impressions_only")).alias("side"),
        F.coalesce("num_clicks", "num_impressions").alias("users"),
    )


def users_sent_never_viewed(sends: DataFrame, impressions: DataFrame) -> DataFrame:
    """Users with sends and no impression at all, with their send rows.

    Both sides are reduced to one row per user before the anti join, so a
    hot user costs one row, not its events.
    """
    sent = sends.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("number_sends"))
    viewers = impressions.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return sent.join(viewers, "user_id", "left_anti")


def user_first_last_seen(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per user: least and greatest event time over the feeds, and how many feeds."""
    u = tagged(feeds, "user_id", "time").where(F.col("user_id").isNotNull())
    feed_bits = F.bit_or(F.expr(f"shiftleft(1, {_FEED})"))
    return u.groupBy("user_id").agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.bit_count(feed_bits).cast("bigint").alias("feeds"),
    )


WEEKLY_COLUMNS = ("sends", "impressions", "clicks", "purchases")


def weekly_user_events(sends, impressions, clicks, purchases) -> DataFrame:
    """Per user and ISO week (Monday, UTC): row counts per feed, 0 when none."""
    feeds = dict(zip(WEEKLY_COLUMNS, (sends, impressions, clicks, purchases)))
    u = tagged(feeds, "user_id", epoch_week_start("time").alias("week_start")).where(F.col("user_id").isNotNull())
    counts = [F.count(F.when(F.col(_FEED) == i, F.lit(1))).alias(n) for i, n in enumerate(WEEKLY_COLUMNS)]
    return u.groupBy("user_id", "week_start").agg(*counts)


def purchase_revenue_by_product(purchases: DataFrame) -> DataFrame:
    """Per product and normalised currency: purchases, buyers and revenue."""
    p = deduplicate(purchases.select("id", "user_id", "product_id", "currency", "price"))
    return p.groupBy("product_id", normal_currency("currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("user_id").alias("buyers"),
        F.sum("price").alias("revenue"),
    )


def daily_active_users(feeds: Mapping[str, DataFrame], approximate: bool = False) -> DataFrame:
    """Distinct active users per UTC day across the feeds."""
    u = tagged(feeds, "user_id", epoch_day("time").alias("day")).where(F.col("user_id").isNotNull())
    users = sketch_distinct("user_id") if approximate else F.count_distinct("user_id")
    return u.groupBy("day").agg(users.alias("users"))


def user_churn(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per ISO week: active users, and those of them absent in the week after.

    The absent are counted once the latest arrival shows that week to be over;
    until then their number is NULL.
    """
    active = tagged(feeds, "user_id", epoch_week_start("time").alias("week_start"))
    active = active.where(F.col("user_id").isNotNull()).select("user_id", "week_start").distinct()
    # A user's week also says that the user is back from the week before.
    weeks = active.select(
        "user_id",
        F.explode(
            F.array(
                F.struct(F.col("week_start").alias("week_start"), F.lit(1).alias("here"), F.lit(0).alias("back")),
                F.struct(F.date_sub("week_start", 7).alias("week_start"), F.lit(0).alias("here"), F.lit(1).alias("back")),
            )
        ).alias("w"),
    ).select("user_id", "w.*")
    users = weeks.groupBy("user_id", "week_start").agg(F.max("here").alias("here"), F.max("back").alias("back"))
    latest = union_all([df.select("loaded_at") for df in feeds.values()]).select(F.max("loaded_at")).scalar()
    absent = F.sum(F.lit(1) - F.col("back"))
    known = F.unix_micros(latest) >= F.unix_date(F.date_add("week_start", 14)) * F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)
    counted = users.where("here = 1").groupBy("week_start").agg(F.count(F.lit(1)).alias("active_users"), absent.alias("absent"))
    return counted.select("week_start", "active_users", F.when(known, F.col("absent")).alias("churned_users"))


USER_CHURN_SQL = """
WITH e AS (SELECT user_id, time, loaded_at FROM card_sends UNION ALL SELECT user_id, time, loaded_at FROM card_impressions
           UNION ALL SELECT user_id, time, loaded_at FROM card_clicks UNION ALL SELECT user_id, time, loaded_at FROM purchase_events
           UNION ALL SELECT user_id, time, loaded_at FROM custom_events),
     w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', make_timestamp(time * 1000000)) AS DATE) AS week_start
           FROM e WHERE user_id IS NOT NULL)
SELECT w.week_start, count(*) AS active_users,
       CASE WHEN (SELECT max(epoch_us(loaded_at)) FROM e) >= epoch_us(CAST(w.week_start + 14 AS TIMESTAMP))
            THEN count(*) FILTER (WHERE n.user_id IS NULL) END AS churned_users
FROM w LEFT JOIN w AS n ON n.user_id = w.user_id AND n.week_start = w.week_start + 7
GROUP BY w.week_start
"""


def custom_event_daily_counts(custom_events: DataFrame) -> DataFrame:
    """Per exact event name and UTC day: distinct events and distinct users."""
    e = deduplicate(custom_events.select("id", "user_id", "name", "time"))
    return e.groupBy("name", epoch_day("time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def heavy_users(feeds: Mapping[str, DataFrame], share: float = 0.01) -> DataFrame:
    """Users holding strictly more than ``share`` of a feed's rows.

    The feed total is a scalar subquery (answered from Parquet footers);
    per-user counts are partially aggregated before their shuffle.
    """
    parts = []
    for feed, df in feeds.items():
        total = df.select(F.count(F.lit(1))).scalar()
        per_user = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            per_user.where(F.col("user_id").isNotNull() & (F.col("rows").cast("double") > total.cast("double") * F.lit(share)))
            .select(
                F.lit(feed).alias("feed"),
                "user_id",
                "rows",
                (F.col("rows").cast("double") / total.cast("double")).alias("share"),
            )
        )
    return union_all(parts)


def shared_keys(frames: Sequence[DataFrame], key: str, min_users: int = 2) -> DataFrame:
    """Keys seen with at least ``min_users`` distinct non-null users."""
    pairs = union_all([df.select(key, "user_id") for df in frames]).where(
        F.col(key).isNotNull() & F.col("user_id").isNotNull()
    )
    counted = pairs.groupBy(key).agg(F.count_distinct("user_id").alias("users"))
    return counted.where(F.col("users") >= min_users)


def platform_counts(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per feed and normalised platform (NULL is its own group)."""
    return union_all(
        [
            df.groupBy(normal_platform("platform").alias("platform"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(feed).alias("feed"), "platform", "rows")
            for feed, df in feeds.items()
        ]
    )


def approx_reach(feeds: Mapping[str, DataFrame], key: str = "campaign_id", of: str = "user_id") -> DataFrame:
    """As ``rollups.reach`` with HyperLogLog sketch estimates instead of exact distinct counts.

    No (key, user) pairs are shuffled: each task ships one sketch per key
    and feed. A count is NULL when the feed has no row for the key and
    exactly 0 when all its users are NULL.
    """
    names = list(feeds)
    u = tagged({n: df.where(F.col(key).isNotNull()) for n, df in feeds.items()}, key, of)
    aggs = []
    for i, n in enumerate(names):
        mine = F.col(_FEED) == i
        aggs.append(F.when(F.max(mine), sketch_distinct(F.when(mine, F.col(of)))).alias(n))
    return u.groupBy(key).agg(*aggs)


def approx_quantiles(df: DataFrame, column: str, quantiles=(0.5, 0.9, 0.99), names=("p50", "p90", "p99"), accuracy: int = 10000) -> DataFrame:
    """One row of approximate quantiles (rank error about 1/accuracy of the rows)."""
    q = F.percentile_approx(column, list(quantiles), accuracy)
    row = df.agg(q.alias("_q"))
    return row.select(*[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


# Equivalent SQL (DuckDB dialect) over the source feeds.
def _dedup_count_sql(table: str, name: str) -> str:
    return f"SELECT user_id, count(DISTINCT id) AS {name} FROM {table} GROUP BY user_id"


DEDUPLICATED_USER_EVENTS_SQL = f"""
SELECT coalesce(s.user_id, i.user_id, c.user_id, p.user_id) AS user_id,
       s.number_sends, i.number_impressions, c.number_clicks, p.number_purchases
FROM ({_dedup_count_sql('card_sends', 'number_sends')}) s
FULL OUTER JOIN ({_dedup_count_sql('card_impressions', 'number_impressions')}) i ON s.user_id = i.user_id
FULL OUTER JOIN ({_dedup_count_sql('card_clicks', 'number_clicks')}) c
  ON coalesce(s.user_id, i.user_id) = c.user_id
FULL OUTER JOIN ({_dedup_count_sql('purchase_events', 'number_purchases')}) p
  ON coalesce(s.user_id, i.user_id, c.user_id) = p.user_id
"""

CAMPAIGN_FUNNEL_SQL = """
WITH k AS (SELECT campaign_id FROM card_sends UNION SELECT campaign_id FROM card_impressions
           UNION SELECT campaign_id FROM card_clicks),
     s AS (SELECT campaign_id, count(DISTINCT user_id) AS n FROM card_sends GROUP BY 1),
     i AS (SELECT campaign_id, count(DISTINCT user_id) AS n FROM card_impressions GROUP BY 1),
     c AS (SELECT campaign_id, count(DISTINCT user_id) AS n FROM card_clicks GROUP BY 1)
SELECT k.campaign_id, coalesce(s.n, 0) AS sent_users, coalesce(i.n, 0) AS viewed_users,
       coalesce(c.n, 0) AS clicked_users,
       CASE WHEN coalesce(i.n, 0) > 0 THEN coalesce(c.n, 0)::DOUBLE / i.n END AS click_through
FROM k LEFT JOIN s USING (campaign_id) LEFT JOIN i USING (campaign_id) LEFT JOIN c USING (campaign_id)
WHERE k.campaign_id IS NOT NULL
"""

CARD_ENGAGEMENT_SQL = """
WITH k AS (SELECT content_card_id FROM card_sends UNION SELECT content_card_id FROM card_impressions
           UNION SELECT content_card_id FROM card_clicks),
     s AS (SELECT content_card_id, count(DISTINCT id) AS n FROM card_sends GROUP BY 1),
     i AS (SELECT content_card_id, count(DISTINCT id) AS n FROM card_impressions GROUP BY 1),
     c AS (SELECT content_card_id, count(DISTINCT id) AS n FROM card_clicks GROUP BY 1)
SELECT k.content_card_id, coalesce(s.n, 0) AS sends, coalesce(i.n, 0) AS impressions,
       coalesce(c.n, 0) AS clicks,
       CASE WHEN coalesce(i.n, 0) > 0 THEN coalesce(c.n, 0)::DOUBLE / i.n END AS click_rate
FROM k LEFT JOIN s USING (content_card_id) LEFT JOIN i USING (content_card_id)
LEFT JOIN c USING (content_card_id)
WHERE k.content_card_id IS NOT NULL
"""

ONE_SIDED_CAMPAIGNS_SQL = """
WITH c AS (SELECT campaign_id, count(DISTINCT user_id) AS n FROM card_clicks
           WHERE campaign_id IS NOT NULL GROUP BY 1),
     i AS (SELECT campaign_id, count(DISTINCT user_id) AS n FROM card_impressions
           WHERE campaign_id IS NOT NULL GROUP BY 1)
SELECT c.campaign_id, 'clicks_only' AS side, c.n AS users FROM c ANTI JOIN i USING (campaign_id)
UNION ALL
SELECT i.campaign_id, 'impressions_only', i.n FROM i ANTI JOIN c USING (campaign_id)
"""

USERS_SENT_NEVER_VIEWED_SQL = """
SELECT user_id, count(*) AS number_sends FROM card_sends
WHERE user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM card_impressions WHERE user_id IS NOT NULL)
GROUP BY user_id
"""

_ALL_FEEDS_SQL = """
  SELECT 'card_sends' AS feed, user_id, time FROM card_sends
  UNION ALL SELECT 'card_impressions', user_id, time FROM card_impressions
  UNION ALL SELECT 'card_clicks', user_id, time FROM card_clicks
  UNION ALL SELECT 'purchase_events', user_id, time FROM purchase_events
  UNION ALL SELECT 'custom_events', user_id, time FROM custom_events
"""

USER_FIRST_LAST_SEEN_SQL = f"""
SELECT user_id, min(time) AS first_time, max(time) AS last_time, count(DISTINCT feed) AS feeds
FROM ({_ALL_FEEDS_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id
"""

WEEKLY_USER_EVENTS_SQL = """
WITH e AS (
  SELECT 'sends' AS feed, user_id, time FROM card_sends
  UNION ALL SELECT 'impressions', user_id, time FROM card_impressions
  UNION ALL SELECT 'clicks', user_id, time FROM card_clicks
  UNION ALL SELECT 'purchases', user_id, time FROM purchase_events)
SELECT user_id, date_trunc('week', DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER))::DATE AS week_start,
       count(*) FILTER (WHERE feed = 'sends') AS sends,
       count(*) FILTER (WHERE feed = 'impressions') AS impressions,
       count(*) FILTER (WHERE feed = 'clicks') AS clicks,
       count(*) FILTER (WHERE feed = 'purchases') AS purchases
FROM e WHERE user_id IS NOT NULL GROUP BY ALL
"""

PURCHASE_REVENUE_BY_PRODUCT_SQL = """
WITH p AS (SELECT DISTINCT ON (id) * FROM purchase_events)
SELECT product_id, upper(regexp_replace(currency, '^\\s+|\\s+$', '', 'g')) AS currency,
       count(*) AS purchases, count(DISTINCT user_id) AS buyers, sum(price) AS revenue
FROM p GROUP BY ALL
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER) AS day, count(DISTINCT user_id) AS users
FROM ({_ALL_FEEDS_SQL}) WHERE user_id IS NOT NULL GROUP BY ALL
"""

CUSTOM_EVENT_DAILY_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT ON (id) * FROM custom_events)
SELECT name, DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER) AS day,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM e GROUP BY ALL
"""

HEAVY_USERS_SQL = f"""
WITH f AS ({_ALL_FEEDS_SQL}),
     t AS (SELECT feed, count(*) AS total FROM f GROUP BY feed),
     u AS (SELECT feed, user_id, count(*) AS rows FROM f WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT u.feed, u.user_id, u.rows, u.rows::DOUBLE / t.total AS share
FROM u JOIN t USING (feed) WHERE u.rows::DOUBLE > t.total * 0.01
"""

SHARED_DEVICES_SQL = """
WITH d AS (
  SELECT device_id, user_id FROM card_sends UNION ALL SELECT device_id, user_id FROM card_impressions
  UNION ALL SELECT device_id, user_id FROM card_clicks UNION ALL SELECT device_id, user_id FROM purchase_events
  UNION ALL SELECT device_id, user_id FROM custom_events)
SELECT device_id, count(DISTINCT user_id) AS users FROM d
WHERE device_id IS NOT NULL AND user_id IS NOT NULL GROUP BY device_id HAVING count(DISTINCT user_id) >= 2
"""

SHARED_AD_IDS_SQL = """
SELECT ad_id, count(DISTINCT user_id) AS users FROM custom_events
WHERE ad_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ad_id HAVING count(DISTINCT user_id) >= 2
"""

PLATFORM_COUNTS_SQL = """
SELECT feed, lower(regexp_replace(platform, '^\\s+|\\s+$', '', 'g')) AS platform, count(*) AS rows
FROM (
  SELECT 'card_impressions' AS feed, platform FROM card_impressions
  UNION ALL SELECT 'card_clicks', platform FROM card_clicks
  UNION ALL SELECT 'purchase_events', platform FROM purchase_events
  UNION ALL SELECT 'custom_events', platform FROM custom_events)
GROUP BY ALL
"""


def variation_engagement(sends: DataFrame, impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per campaign and message variation: distinct users sent, shown and clicking, and the click-through."""
    r = reach(
        {"sent_users": sends, "viewed_users": impressions, "clicked_users": clicks},
        key=["campaign_id", "message_variation_id"],
    )
    r = r.select(
        "campaign_id", "message_variation_id", _zero("sent_users"), _zero("viewed_users"), _zero("clicked_users")
    )
    return r.withColumn("click_through", _ratio("clicked_users", "viewed_users"))


def workspace_popularity(scores: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Campaign popularity min-max scaled to 1..100 within each owning workspace.

    The workspace comes from the catalogue (NULL for campaigns it lacks,
    which are scaled among themselves). Bounds are one row per workspace;
    they are joined back on the workspace key with NULL-safe equality.
    """
    owned = scores.join(campaigns.select("campaign_id", "app_group_id"), "campaign_id", "left")
    b = owned.groupBy("app_group_id").agg(F.min("popularity").alias("_lo"), F.max("popularity").alias("_hi"))
    b = b.withColumnRenamed("app_group_id", "_ws")
    joined = owned.join(b, owned["app_group_id"].eqNullSafe(b["_ws"]), "left")
    factor = F.try_divide(F.lit(99.0), (F.col("_hi") - F.col("_lo")).cast("double"))
    scaled = F.lit(1.0) + (F.col("popularity") - F.col("_lo")).cast("double") * factor
    return joined.select(
        "app_group_id", "campaign_id", "popularity", scaled.alias("workspace_scaled_popularity")
    )


VARIATION_ENGAGEMENT_SQL = """
WITH k AS (SELECT campaign_id, message_variation_id FROM card_sends
           UNION SELECT campaign_id, message_variation_id FROM card_impressions
           UNION SELECT campaign_id, message_variation_id FROM card_clicks),
     s AS (SELECT campaign_id, message_variation_id, count(DISTINCT user_id) AS n FROM card_sends GROUP BY ALL),
     i AS (SELECT campaign_id, message_variation_id, count(DISTINCT user_id) AS n FROM card_impressions GROUP BY ALL),
     c AS (SELECT campaign_id, message_variation_id, count(DISTINCT user_id) AS n FROM card_clicks GROUP BY ALL)
SELECT k.campaign_id, k.message_variation_id, coalesce(s.n, 0) AS sent_users,
       coalesce(i.n, 0) AS viewed_users, coalesce(c.n, 0) AS clicked_users,
       CASE WHEN coalesce(i.n, 0) > 0 THEN coalesce(c.n, 0)::DOUBLE / i.n END AS click_through
FROM k
LEFT JOIN s ON s.campaign_id = k.campaign_id AND s.message_variation_id IS NOT DISTINCT FROM k.message_variation_id
LEFT JOIN i ON i.campaign_id = k.campaign_id AND i.message_variation_id IS NOT DISTINCT FROM k.message_variation_id
LEFT JOIN c ON c.campaign_id = k.campaign_id AND c.message_variation_id IS NOT DISTINCT FROM k.message_variation_id
WHERE k.campaign_id IS NOT NULL
"""


def in_delivery_window(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Events of catalogue campaigns whose time lies in the campaign's delivery window.

    The window is [starts_at, ends_at], both ends included, compared at
    microsecond precision. The catalogue is a small table; the join is left
    to adaptive execution, which broadcasts it when its measured size allows.
    """
    window = campaigns.select(
        "campaign_id",
        F.unix_micros("starts_at").alias("_starts"),
        F.unix_micros("ends_at").alias("_ends"),
    )
    at = F.col("time") * F.lit(MICROS_PER_SECOND)
    return (
        events.join(window, "campaign_id")
        .where((at >= F.col("_starts")) & (at <= F.col("_ends")))
        .drop("_starts", "_ends")
    )


def campaign_window_reach(clicks: DataFrame, impressions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct clicking and viewing users per campaign, counting only events in its delivery window."""
    return reach(
        {
            "num_clicks": in_delivery_window(clicks, campaigns),
            "num_impressions": in_delivery_window(impressions, campaigns),
        }
    )


CAMPAIGN_WINDOW_REACH_SQL = """
WITH w AS (SELECT campaign_id, epoch_us(starts_at) AS s, epoch_us(ends_at) AS e FROM campaigns),
     c AS (SELECT k.campaign_id, count(DISTINCT k.user_id) AS n FROM card_clicks k JOIN w USING (campaign_id)
           WHERE k.time * 1000000 >= w.s AND k.time * 1000000 <= w.e GROUP BY 1),
     i AS (SELECT k.campaign_id, count(DISTINCT k.user_id) AS n FROM card_impressions k JOIN w USING (campaign_id)
           WHERE k.time * 1000000 >= w.s AND k.time * 1000000 <= w.e GROUP BY 1)
SELECT coalesce(c.campaign_id, i.campaign_id) AS campaign_id, c.n AS num_clicks, i.n AS num_impressions
FROM c FULL OUTER JOIN i ON c.campaign_id = i.campaign_id
"""
