"""Give events without a user to the one user whose customer id or device they carry."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.operators.activity import union_all
from engagekit.sources.catalog import Layer

# What identifies a user, the most reliable first.
KEYS = ("external_user_id", "device_id")


def owners(feeds: Sequence[DataFrame], key: str) -> DataFrame:
    """Each ``key`` of rows with a user, and ``_by_<key>`` with its user, NULL where it has several."""
    known = union_all([df.select(key, "user_id") for df in feeds]).where(F.col(key).isNotNull() & F.col("user_id").isNotNull())
    users = known.groupBy(key).agg(F.min("user_id").alias("_least"), F.max("user_id").alias("_greatest"))
    only = F.when(F.col("_least") == F.col("_greatest"), F.col("_least"))
    return users.select(key, F.struct(only.alias("user_id"), F.lit(key).alias("matched_by")).alias(f"_by_{key}"))


def assign(events: DataFrame, by_key: Mapping[str, DataFrame]) -> DataFrame:
    """The events without a user, with ``user_id`` filled in where possible, and ``matched_by``.

    The first key that known rows share decides, also when it has several users.
    """
    found = events.where(F.col("user_id").isNull())
    for key, users in by_key.items():
        found = found.join(users, key, "left")
    match = F.coalesce(*[f"_by_{key}" for key in by_key])
    found = found.withColumns({"user_id": match["user_id"], "matched_by": F.when(match["user_id"].isNotNull(), match["matched_by"])})
    return found.select(*events.columns, "matched_by")


def assign_anonymous_events(spark: SparkSession, feeds: Mapping[str, DataFrame], layer: Layer) -> DataFrame:
    """Write each feed whole as ``<feed>_assigned``; return what became of each anonymous event."""
    by_key = {key: owners([*feeds.values()], key).checkpoint() for key in KEYS}
    found = {feed: assign(df, by_key) for feed, df in feeds.items()}
    layer.overwrite_all(
        spark,
        {
            f"{feed}_assigned": df.where(F.col("user_id").isNotNull()).unionByName(found[feed].drop("matched_by"))
            for feed, df in feeds.items()
        },
    )
    return union_all(
        [df.select(F.lit(feed).alias("feed"), "id", "user_id", "matched_by").distinct() for feed, df in found.items()]
    )


_FEEDS_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, id, user_id, external_user_id, device_id FROM {feed}"
    for feed in ("card_sends", "card_impressions", "card_clicks", "purchase_events", "custom_events")
)

ASSIGN_ANONYMOUS_EVENTS_SQL = f"""
WITH e AS ({_FEEDS_SQL}),
     x AS (SELECT external_user_id, min(user_id) AS u, count(DISTINCT user_id) AS n FROM e
           WHERE user_id IS NOT NULL AND external_user_id IS NOT NULL GROUP BY 1),
     d AS (SELECT device_id, min(user_id) AS u, count(DISTINCT user_id) AS n FROM e
           WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY 1)
SELECT DISTINCT e.feed, e.id, CASE WHEN coalesce(x.n, d.n) = 1 THEN coalesce(x.u, d.u) END AS user_id,
       CASE WHEN x.n = 1 THEN 'external_user_id' WHEN x.n IS NULL AND d.n = 1 THEN 'device_id' END AS matched_by
FROM e LEFT JOIN x USING (external_user_id) LEFT JOIN d USING (device_id) WHERE e.user_id IS NULL
"""
