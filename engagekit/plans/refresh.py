"""The weekly refresh: land the feeds, publish the rollup and the scores.

Steps pass data only through tables. Landing snapshots every feed first, so
the rollup and the scores are computed from one consistent copy; each
table is replaced whole, so a rerun on unchanged feeds gives identical
tables and a rerun after a stop completes the refresh.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from engagekit.operators.extract import extract
from engagekit.operators.profiles import (
    SEND_FEED_PROFILE_SQL,
    USER_EVENTS_PROFILE_SQL,
    send_profile,
    user_table_profile,
)
from engagekit.operators.rollups import CAMPAIGN_REACH_SQL, USER_EVENTS_SQL, campaign_reach, user_events
from engagekit.operators.scoring import (
    check_range,
    popularity,
    scale_with_bounds,
)
from engagekit.plans.erasure import remember
from engagekit.plans.marks import replace_raw
from engagekit.sources.catalog import PROCESSED, RAW, Environment, Layer, run_concurrently
from engagekit.sources.feeds import (
    CARD_CLICKS,
    CARD_IMPRESSIONS,
    CARD_SENDS,
    COUNTED_FEEDS,
    FEEDS,
    RAW_TABLES,
    REQUIRED_COLUMNS,
    require_columns,
)

AGG_USER_EVENTS = "agg_user_events"
CAMPAIGN_POPULARITY = "campaign_popularity"
PROCESSED_TABLES = (AGG_USER_EVENTS, CAMPAIGN_POPULARITY)

LANDED_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])
METRIC_SCHEMA = StructType(
    [StructField("profile", StringType()), StructField("metric", StringType()), StructField("value", LongType())]
)
TABLE_SCHEMA = StructType(
    [
        StructField("environment", StringType()),
        StructField("layer", StringType()),
        StructField("table_name", StringType()),
        StructField("row_count", LongType()),
    ]
)
CHECK_SCHEMA = StructType(
    [
        StructField("layer", StringType()),
        StructField("table_name", StringType()),
        StructField("row_count", LongType()),
        StructField("content_matches", BooleanType()),
    ]
)


def table_counts(spark: SparkSession, layer: Layer, tables) -> DataFrame:
    """(table_name, row_count) of tables as stored now; Parquet answers from footers."""
    parts = [
        layer.read(spark, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def land_raw_events(spark: SparkSession, feeds: Mapping[str, DataFrame], raw: Layer) -> DataFrame:
    """Replace the five raw tables with the feeds' raw projections.

    Every feed is checked before the first write. Incremental landing goes on
    from here. Returns the rows now in each raw table.
    """
    require_columns(feeds, {f: REQUIRED_COLUMNS[f] for f in FEEDS})
    replace_raw(spark, raw, {f: feeds[f] for f in FEEDS}, extract)
    return table_counts(spark, raw, [RAW_TABLES[f] for f in FEEDS])


def landed(spark: SparkSession, raw: Layer, feed: str) -> DataFrame:
    return raw.read(spark, RAW_TABLES[feed])


def publish_user_events(spark: SparkSession, raw: Layer, processed: Layer) -> DataFrame:
    """Roll the four landed count feeds up per user and replace agg_user_events."""
    rollup = user_events(*[landed(spark, raw, f) for f in COUNTED_FEEDS])
    processed.overwrite(spark, rollup, AGG_USER_EVENTS)
    return processed.read(spark, AGG_USER_EVENTS)


def refresh_user_events(
    spark: SparkSession, feeds: Mapping[str, DataFrame], raw: Layer, processed: Layer
) -> DataFrame:
    """Land the five feeds, then publish the per-user rollup from the landed copy."""
    land_raw_events(spark, feeds, raw)
    return publish_user_events(spark, raw, processed)


def scored_campaigns(clicks: DataFrame, impressions: DataFrame) -> DataFrame:
    """Campaign reach with popularity, before scaling."""
    return popularity(campaign_reach(clicks, impressions))


def publish_campaign_popularity(
    spark: SparkSession, clicks: DataFrame, impressions: DataFrame, processed: Layer, require_range: bool = False
) -> DataFrame:
    """Score, scale and replace campaign_popularity.

    The score frame holds one row per campaign (a catalogue-sized set), so
    it is cached between the bounds check and the write instead of being
    recomputed. Without a range of scores the scaled scores are NULL, or with
    ``require_range`` it raises before the write, leaving the previous table.
    """
    scores = scored_campaigns(clicks, impressions).persist()
    try:
        b = scores.agg(F.min("popularity").alias("lo"), F.max("popularity").alias("hi")).first()
        if require_range:
            check_range(b["lo"], b["hi"])
        processed.overwrite(spark, scale_with_bounds(scores, "popularity", b["lo"], b["hi"]), CAMPAIGN_POPULARITY)
    finally:
        scores.unpersist()
    return processed.read(spark, CAMPAIGN_POPULARITY)


def refresh_campaign_popularity(spark: SparkSession, raw: Layer, processed: Layer) -> DataFrame:
    """Score campaigns from the landed clicks and impressions and publish them, if they have a range of scores."""
    return publish_campaign_popularity(
        spark, landed(spark, raw, CARD_CLICKS), landed(spark, raw, CARD_IMPRESSIONS), processed, require_range=True
    )


def _metric_rows(profile_name: str, row) -> list[tuple]:
    return [(profile_name, k, v) for k, v in row.asDict().items()]


def full_refresh(spark: SparkSession, feeds: Mapping[str, DataFrame], env: Environment) -> DataFrame:
    """Profile the send feed, refresh the rollup, profile it, refresh the scores.

    Returns (profile, metric, value) rows: the send-feed and user-table
    profiles. Each profile is one global aggregate of one row. Steps that
    do not depend on each other run side by side: the send profile with the
    landing and rollup, the user-table profile with the scoring. A failed
    scoring still raises after agg_user_events is published.
    """
    require_columns(feeds, {f: REQUIRED_COLUMNS[f] for f in FEEDS})
    first = run_concurrently(
        {
            "send_profile": lambda: send_profile(feeds[CARD_SENDS]).first(),
            "rollup": lambda: refresh_user_events(spark, feeds, env.raw, env.processed),
        }
    )
    sends_row, agg = first["send_profile"], first["rollup"]
    second = run_concurrently(
        {
            "user_profile": lambda: user_table_profile(agg).first(),
            "scores": lambda: refresh_campaign_popularity(spark, env.raw, env.processed),
        }
    )
    users_row = second["user_profile"]
    rows = _metric_rows("send_feed", sends_row) + _metric_rows("user_events", users_row)
    return spark.createDataFrame(rows, METRIC_SCHEMA)


def erase_users(spark: SparkSession, feeds: Mapping[str, DataFrame], requests: DataFrame, env: Environment) -> DataFrame:
    """Erase the users whose ``user_id`` is in ``requests`` from all seven tables; report the rows before and after.

    The requests are stored first. From then on every landing leaves these users out, so
    the tables are simply landed and published again, and so is a job that stopped.
    Raw tables hold no customer ids, so only the feeds can tell whose the rows without a user id are.
    """
    tables = [(RAW, RAW_TABLES[f]) for f in FEEDS] + [(PROCESSED, t) for t in PROCESSED_TABLES]

    def sizes() -> list[int]:
        stored = [env.layer(layer).find(spark, table) for layer, table in tables]
        return [0 if df is None else df.count() for df in stored]

    before = sizes()
    remember(spark, feeds, requests, env.raw)
    refresh_user_events(spark, feeds, env.raw, env.processed)
    publish_campaign_popularity(spark, landed(spark, env.raw, CARD_CLICKS), landed(spark, env.raw, CARD_IMPRESSIONS), env.processed)
    rows = [(*table, was, now) for table, was, now in zip(tables, before, sizes())]
    return spark.createDataFrame(rows, "layer string, table_name string, rows_before bigint, rows_after bigint")


def environment_tables(spark: SparkSession, feeds: Mapping[str, DataFrame], env: Environment) -> DataFrame:
    """Run the full refresh in ``env`` and report every table it wrote."""
    full_refresh(spark, feeds, env)
    raw = table_counts(spark, env.raw, [RAW_TABLES[f] for f in FEEDS]).select(
        F.lit(env.name).alias("environment"), F.lit(RAW).alias("layer"), "table_name", "row_count"
    )
    processed = table_counts(spark, env.processed, PROCESSED_TABLES).select(
        F.lit(env.name).alias("environment"), F.lit(PROCESSED).alias("layer"), "table_name", "row_count"
    )
    return raw.unionByName(processed)


def compare_rows(have: DataFrame, want: DataFrame) -> DataFrame:
    """One row: the rows of ``have``, and whether it equals ``want`` as a multiset.

    Both sides are tagged +1 and -1 and grouped on the whole row (NULLs
    group together) in one shuffle; the frames are equal when every row's
    tags cancel out.
    """
    cols = have.columns
    tagged = have.select(*cols, F.lit(1).alias("_side")).unionByName(want.select(*cols, F.lit(-1).alias("_side")))
    per_row = tagged.groupBy(*cols).agg(
        F.sum(F.when(F.col("_side") > 0, F.lit(1)).otherwise(F.lit(0))).alias("_have"),
        F.sum("_side").alias("_balance"),
    )
    return per_row.agg(
        F.coalesce(F.sum("_have"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.bool_and(F.col("_balance") == 0), F.lit(True)).alias("content_matches"),
    )


def expected_tables(spark: SparkSession, feeds: Mapping[str, DataFrame]) -> dict[tuple[str, str], DataFrame]:
    """What each of the seven tables must hold after a refresh of ``feeds``."""
    expected = {(RAW, RAW_TABLES[f]): extract(feeds[f], f) for f in FEEDS}
    counted = [extract(feeds[f], f) for f in COUNTED_FEEDS]
    expected[(PROCESSED, AGG_USER_EVENTS)] = user_events(*counted)
    scores = scored_campaigns(extract(feeds[CARD_CLICKS], CARD_CLICKS), extract(feeds[CARD_IMPRESSIONS], CARD_IMPRESSIONS))
    b = scores.agg(F.min("popularity").alias("lo"), F.max("popularity").alias("hi")).first()
    expected[(PROCESSED, CAMPAIGN_POPULARITY)] = scale_with_bounds(scores, "popularity", b["lo"], b["hi"])
    return expected


def verify_refresh(spark: SparkSession, feeds: Mapping[str, DataFrame], env: Environment) -> DataFrame:
    """Per table: rows stored now and whether they equal what the feeds define."""
    parts = []
    for (layer_name, table), want in expected_tables(spark, feeds).items():
        have = env.layer(layer_name).read(spark, table)
        check = compare_rows(have.select(*want.columns), want)
        parts.append(
            check.select(F.lit(layer_name).alias("layer"), F.lit(table).alias("table_name"), "row_count", "content_matches")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Equivalent SQL (DuckDB dialect) for the refresh reports, over the source feeds.
LAND_RAW_EVENTS_SQL = """
SELECT 'user_sends' AS table_name, count(*) AS row_count FROM card_sends
UNION ALL SELECT 'user_impressions', count(*) FROM card_impressions
UNION ALL SELECT 'user_clicks', count(*) FROM card_clicks
UNION ALL SELECT 'user_purchases', count(*) FROM purchase_events
UNION ALL SELECT 'user_behaviors', count(*) FROM custom_events
"""

FULL_REFRESH_SQL = f"""
WITH s AS ({SEND_FEED_PROFILE_SQL}), u AS ({USER_EVENTS_PROFILE_SQL})
SELECT 'send_feed' AS profile, 'row_count' AS metric, row_count AS value FROM s
UNION ALL SELECT 'send_feed', 'unique_user_count', unique_user_count FROM s
UNION ALL SELECT 'send_feed', 'unique_device_id', unique_device_id FROM s
UNION ALL SELECT 'user_events', 'row_count', row_count FROM u
UNION ALL SELECT 'user_events', 'unique_user_count', unique_user_count FROM u
UNION ALL SELECT 'user_events', 'user_max_clicks', user_max_clicks FROM u
UNION ALL SELECT 'user_events', 'user_min_clicks', user_min_clicks FROM u
"""

ENVIRONMENT_TABLES_SQL = f"""
SELECT 'local' AS environment, 'raw' AS layer, table_name, row_count FROM ({LAND_RAW_EVENTS_SQL})
UNION ALL SELECT 'local', 'processed', 'agg_user_events', count(*) FROM ({USER_EVENTS_SQL})
UNION ALL SELECT 'local', 'processed', 'campaign_popularity', count(*) FROM ({CAMPAIGN_REACH_SQL})
"""
