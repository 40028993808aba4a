"""Cleaning jobs: drop repeated deliveries, quarantine rows that break rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.operators.activity import deduplicate, union_all
from engagekit.operators.extract import extract
from engagekit.operators.quality import with_reasons
from engagekit.plans.erasure import without_erased
from engagekit.plans.marks import replace_raw
from engagekit.sources.catalog import Layer
from engagekit.sources.feeds import PROPERTIES_FEEDS, RAW_TABLES


def deduplicate_feeds(spark: SparkSession, feeds: Mapping[str, DataFrame], layer: Layer) -> DataFrame:
    """Write ``<feed>_dedup`` (one row per id, without erased users) for each feed; report the rows removed."""
    feeds = without_erased(spark, feeds, layer)
    layer.overwrite_all(spark, {f"{feed}_dedup": deduplicate(df) for feed, df in feeds.items()})
    parts = []
    for feed, df in feeds.items():
        written = layer.read(spark, f"{feed}_dedup")
        tagged_in = df.select(F.lit(1).alias("_in"), F.lit(0).alias("_out"))
        tagged_out = written.select(F.lit(0).alias("_in"), F.lit(1).alias("_out"))
        parts.append(
            tagged_in.unionByName(tagged_out)
            .agg(F.sum("_in").cast("bigint").alias("input_rows"), F.sum("_out").cast("bigint").alias("output_rows"))
            .select(
                F.lit(feed).alias("feed"),
                F.coalesce("input_rows", F.lit(0).cast("bigint")).alias("input_rows"),
                F.coalesce("output_rows", F.lit(0).cast("bigint")).alias("output_rows"),
            )
        )
    report = union_all(parts)
    return report.withColumn("repeated_rows", F.col("input_rows") - F.col("output_rows"))


def quarantine_and_land(spark: SparkSession, feeds: Mapping[str, DataFrame], raw: Layer) -> DataFrame:
    """Split each feed by the row rules, keep the failures, land the clean rows.

    Where a rule needs the Python JSON check, the flagged feed is
    checkpointed to the shared checkpoint folder so the check runs once per
    row. Other feeds' rules are cheap column expressions. Incremental landing
    goes on after the rows seen here, quarantined ones included. Erased users
    are in neither. Returns rows per feed and reason ('clean' for rows breaking no rule), counted in the
    tables written.
    """
    feeds = without_erased(spark, feeds, raw)
    flagged = {
        feed: with_reasons(df, feed).checkpoint() if feed in PROPERTIES_FEEDS else with_reasons(df, feed)
        for feed, df in feeds.items()
    }
    bad = {f"{feed}_quarantine": df.where(F.size("reasons") > 0) for feed, df in flagged.items()}
    raw.overwrite_all(spark, bad)
    replace_raw(spark, raw, flagged, lambda df, feed: extract(df.where(F.size("reasons") == 0), feed))
    parts = []
    for feed in feeds:
        broken = raw.read(spark, f"{feed}_quarantine").select(F.explode("reasons").alias("reason"))
        clean = raw.read(spark, RAW_TABLES[feed]).select(F.lit("clean").alias("reason"))
        counts = broken.unionByName(clean).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.select(F.lit(feed).alias("feed"), "reason", "rows"))
    return union_all(parts)


DEDUPLICATE_FEEDS_SQL = """
SELECT 'card_sends' AS feed, count(*) AS input_rows, count(DISTINCT id) AS output_rows,
       count(*) - count(DISTINCT id) AS repeated_rows FROM card_sends
UNION ALL SELECT 'card_impressions', count(*), count(DISTINCT id), count(*) - count(DISTINCT id) FROM card_impressions
UNION ALL SELECT 'card_clicks', count(*), count(DISTINCT id), count(*) - count(DISTINCT id) FROM card_clicks
UNION ALL SELECT 'purchase_events', count(*), count(DISTINCT id), count(*) - count(DISTINCT id) FROM purchase_events
UNION ALL SELECT 'custom_events', count(*), count(DISTINCT id), count(*) - count(DISTINCT id) FROM custom_events
"""
