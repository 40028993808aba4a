"""Per-key counts and distinct counts, and their outer merges.

Two forms are offered. The building blocks (``count_by``, ``distinct_by``,
``outer_merge``) mirror the classic plan: aggregate each feed, then chain
full outer joins on the key. The fused forms (``event_counts``, ``reach``)
compute the same rows with one union and one or two aggregations, so a
rollup of N feeds shuffles once (or twice) instead of 2N-1 times, and a hot
key is combined map-side by the partial aggregate before any shuffle.

NULL rules kept by both forms: a count missing because a feed has no row
for a key is NULL, never 0; NULL keys are grouped (one NULL-key row per
feed) and never match across feeds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FEED = "_feed"


def count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per key (NULL keys form one group)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def distinct_by(df: DataFrame, key: str, of: str, name: str) -> DataFrame:
    """Distinct non-null ``of`` values per non-null key (0 when all are NULL)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count_distinct(F.col(of)).alias(name))
    )


def outer_merge(frames: Sequence[DataFrame], key: str) -> DataFrame:
    """Chain full outer equi-joins on ``key``; the key appears once."""
    return reduce(lambda a, b: a.join(b, key, "full"), frames)


def _tagged_union(frames: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    parts = [
        df.select(*[F.col(c) for c in columns], F.lit(i).alias(_FEED))
        for i, df in enumerate(frames)
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _per_feed(i: int, value: Column) -> Column:
    # NULL for rows of other feeds, so the sum is NULL when the feed is absent.
    return F.when(F.col(_FEED) == F.lit(i), value)


def event_counts(feeds: Mapping[str, DataFrame], key: str = "user_id") -> DataFrame:
    """Fused outer merge of per-feed row counts.

    ``feeds`` maps each output count column to its event DataFrame. One row
    per non-null key in any feed, plus one NULL-key row per feed that has
    NULL keys. Grouping on a helper that holds the feed tag only for NULL
    keys keeps the NULL-key rows of different feeds apart, as the join form
    does.
    """
    names = list(feeds)
    union = _tagged_union(list(feeds.values()), [key])
    null_feed = F.when(F.col(key).isNull(), F.col(_FEED)).alias("_null_feed")
    counts = [
        F.sum(_per_feed(i, F.lit(1).cast("bigint"))).alias(name) for i, name in enumerate(names)
    ]
    return union.groupBy(F.col(key), null_feed).agg(*counts).select(key, *names)


def reach(
    feeds: Mapping[str, DataFrame], key: str | Sequence[str] = "campaign_id", of: str = "user_id"
) -> DataFrame:
    """Fused outer merge of per-feed distinct counts.

    One row per non-null key in any feed (a composite key needs its first
    column non-null); each count is the number of distinct non-null ``of``
    values among that feed's rows for the key, 0 when all of them are NULL,
    NULL when the feed has no row for the key. The distinct (key, of, feed)
    triples are formed first (partial aggregation removes repeats before
    the shuffle), then counted per key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    names = list(feeds)
    frames = [df.where(F.col(keys[0]).isNotNull()) for df in feeds.values()]
    triples = _tagged_union(frames, [*keys, of]).distinct()
    known = F.when(F.col(of).isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    counts = [F.sum(_per_feed(i, known)).alias(name) for i, name in enumerate(names)]
    return triples.groupBy(*keys).agg(*counts)


def zero_filled(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NULL counts by 0 (an explicit option; rollups keep NULLs)."""
    return df.select(
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


USER_COUNT_COLUMNS = ("number_sends", "number_impressions", "number_clicks", "number_purchases")


def user_events(sends: DataFrame, impressions: DataFrame, clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per-user send, impression, click and purchase row counts."""
    return event_counts(dict(zip(USER_COUNT_COLUMNS, (sends, impressions, clicks, purchases))))


def campaign_reach(clicks: DataFrame, impressions: DataFrame) -> DataFrame:
    """Distinct clicking and viewing users per campaign."""
    return reach({"num_clicks": clicks, "num_impressions": impressions})


# Equivalent SQL (DuckDB dialect), in the join form the fused plans replace.
def _count_sql(table: str, name: str) -> str:
    return f"SELECT user_id, count(*) AS {name} FROM {table} GROUP BY user_id"


SENDS_PER_USER_SQL = _count_sql("card_sends", "number_sends")
IMPRESSIONS_PER_USER_SQL = _count_sql("card_impressions", "number_impressions")
CLICKS_PER_USER_SQL = _count_sql("card_clicks", "number_clicks")
PURCHASES_PER_USER_SQL = _count_sql("purchase_events", "number_purchases")

CAMPAIGN_CLICKERS_SQL = (
    "SELECT campaign_id, count(DISTINCT user_id) AS num_clicks FROM card_clicks "
    "WHERE campaign_id IS NOT NULL GROUP BY campaign_id"
)
CAMPAIGN_VIEWERS_SQL = (
    "SELECT campaign_id, count(DISTINCT user_id) AS num_impressions FROM card_impressions "
    "WHERE campaign_id IS NOT NULL GROUP BY campaign_id"
)

# Full outer joins on user_id: NULL keys never match, so each feed's
# NULL-user group stays its own row, as in the fused plan.
USER_EVENTS_SQL = f"""
SELECT coalesce(s.user_id, i.user_id, c.user_id, p.user_id) AS user_id,
       s.number_sends, i.number_impressions, c.number_clicks, p.number_purchases
FROM ({SENDS_PER_USER_SQL}) s
FULL OUTER JOIN ({IMPRESSIONS_PER_USER_SQL}) i ON s.user_id = i.user_id
FULL OUTER JOIN ({CLICKS_PER_USER_SQL}) c ON coalesce(s.user_id, i.user_id) = c.user_id
FULL OUTER JOIN ({PURCHASES_PER_USER_SQL}) p ON coalesce(s.user_id, i.user_id, c.user_id) = p.user_id
"""

USER_EVENTS_ZERO_FILLED_SQL = f"""
SELECT user_id, coalesce(number_sends, 0) AS number_sends,
       coalesce(number_impressions, 0) AS number_impressions,
       coalesce(number_clicks, 0) AS number_clicks,
       coalesce(number_purchases, 0) AS number_purchases
FROM ({USER_EVENTS_SQL})
"""

CAMPAIGN_REACH_SQL = f"""
SELECT coalesce(c.campaign_id, i.campaign_id) AS campaign_id, c.num_clicks, i.num_impressions
FROM ({CAMPAIGN_CLICKERS_SQL}) c
FULL OUTER JOIN ({CAMPAIGN_VIEWERS_SQL}) i ON c.campaign_id = i.campaign_id
"""
