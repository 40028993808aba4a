"""Data-quality checks: required columns, row rules, JSON validity, arrivals.

Rule checks are column expressions evaluated in the scan's stage; the only
Python in this module is the strict JSON validator, applied per value.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from engagekit.functions.columns import (
    MICROS_PER_SECOND,
    arrival_delay_micros,
    epoch_day,
    is_json_object,
    normal_name,
    timestamp_hour,
)
from engagekit.sources.feeds import PROPERTIES_FEEDS, REQUIRED_COLUMNS, missing_columns

SCHEMA_REPORT = StructType(
    [StructField("feed", StringType()), StructField("column_name", StringType()), StructField("present", BooleanType())]
)

STALE_SECONDS = 31536000  # loaded more than a year after the event
LATE_SECONDS = 86400  # loaded more than a day after the event


def schema_report(
    spark: SparkSession, feeds: Mapping[str, DataFrame], required: Mapping[str, tuple] = REQUIRED_COLUMNS
) -> DataFrame:
    """One row per feed and required column, telling whether it is present.

    Only schemas are inspected; no data is read.
    """
    rows = []
    for feed, cols in required.items():
        absent = set(missing_columns(feeds[feed], cols))
        rows += [(feed, c.lower(), c not in absent) for c in cols]
    return spark.createDataFrame(rows, SCHEMA_REPORT)


def rule_flags(df: DataFrame, feed: str) -> dict[str, Column]:
    """Boolean column per quarantine rule that applies to ``feed``."""
    delay = arrival_delay_micros()
    flags = {
        "null_user": F.col("user_id").isNull(),
        "future_time": delay < F.lit(0),
        "stale_time": delay > F.lit(STALE_SECONDS * MICROS_PER_SECOND),
    }
    if feed in PROPERTIES_FEEDS:
        flags["bad_properties"] = ~is_json_object(F.col("properties"))
    return {k: F.coalesce(v, F.lit(False)) for k, v in flags.items()}


def with_reasons(df: DataFrame, feed: str) -> DataFrame:
    """Append ``reasons``: the array of broken rules, empty for a clean row."""
    flags = rule_flags(df, feed)
    reasons = F.filter(
        F.array(*[F.when(flag, F.lit(name)) for name, flag in flags.items()]), lambda r: r.isNotNull()
    )
    return df.withColumn("reasons", reasons)


def invalid_properties(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct (feed, id) whose properties is NULL or not a JSON object."""
    parts = [
        df.where(~is_json_object(F.col("properties")))
        .select(F.lit(feed).alias("feed"), "id", "properties")
        .distinct()  # rows sharing an id are copies
        for feed, df in feeds.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def late_arrivals(feeds: Mapping[str, DataFrame], late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per feed and UTC event day: rows, and rows landed more than a day late."""
    late = arrival_delay_micros() > F.lit(late_seconds * MICROS_PER_SECOND)
    parts = [
        df.groupBy(epoch_day("time").alias("event_day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(late, F.lit(1))).alias("late_rows"))
        .select(F.lit(feed).alias("feed"), "event_day", "rows", "late_rows")
        for feed, df in feeds.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def arrivals_per_hour(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per feed and UTC arrival hour."""
    parts = [
        df.groupBy(timestamp_hour("loaded_at").alias("arrival_hour"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(feed).alias("feed"), "arrival_hour", "rows")
        for feed, df in feeds.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def name_variants(card_feeds: Mapping[str, DataFrame], campaigns: DataFrame) -> DataFrame:
    """Per campaign: distinct exact names, distinct normal forms, catalogue agreement.

    Names are reduced to distinct (campaign_id, name) pairs before the
    Unicode case folding runs, so the Python helper sees each spelling once
    per partition rather than once per event.
    """
    seen = reduce(
        lambda a, b: a.unionByName(b),
        [
            df.where(F.col("campaign_id").isNotNull() & F.col("campaign_name").isNotNull()).select(
                "campaign_id", "campaign_name"
            )
            for df in card_feeds.values()
        ],
    ).distinct()
    seen = seen.withColumn("normal", normal_name("campaign_name"))
    catalogue = campaigns.select(
        F.col("campaign_id"), normal_name("campaign_name").alias("catalogue_normal")
    )
    joined = seen.join(catalogue, "campaign_id", "left")
    return joined.groupBy("campaign_id").agg(
        F.count_distinct("campaign_name").alias("names"),
        F.count_distinct("normal").alias("normal_names"),
        F.when(
            F.max(F.col("catalogue_normal").isNotNull()),
            F.bool_and(F.coalesce(F.col("normal") == F.col("catalogue_normal"), F.lit(False))),
        ).alias("catalogue_match"),
    )


LATE_ARRIVALS_SQL = """
SELECT feed, event_day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - time * 1000000 > 86400000000) AS late_rows
FROM (
  SELECT 'card_sends' AS feed, time, loaded_at FROM card_sends
  UNION ALL SELECT 'card_impressions', time, loaded_at FROM card_impressions
  UNION ALL SELECT 'card_clicks', time, loaded_at FROM card_clicks
  UNION ALL SELECT 'purchase_events', time, loaded_at FROM purchase_events
  UNION ALL SELECT 'custom_events', time, loaded_at FROM custom_events
) f, LATERAL (SELECT (DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER)) AS event_day)
GROUP BY feed, event_day
"""

ARRIVALS_PER_HOUR_SQL = """
SELECT feed, make_timestamp((epoch_us(loaded_at) // 3600000000) * 3600000000) AS arrival_hour,
       count(*) AS rows
FROM (
  SELECT 'card_sends' AS feed, loaded_at FROM card_sends
  UNION ALL SELECT 'card_impressions', loaded_at FROM card_impressions
  UNION ALL SELECT 'card_clicks', loaded_at FROM card_clicks
  UNION ALL SELECT 'purchase_events', loaded_at FROM purchase_events
  UNION ALL SELECT 'custom_events', loaded_at FROM custom_events
)
GROUP BY ALL
"""

# DuckDB's JSON reader is strict RFC 8259 text; a top-level object is required.
_BAD_JSON_SQL = "NOT coalesce(CASE WHEN json_valid(properties) THEN json_type(properties::JSON) = 'OBJECT' END, false)"

INVALID_PROPERTIES_SQL = f"""
SELECT DISTINCT 'purchase_events' AS feed, id, properties FROM purchase_events WHERE {_BAD_JSON_SQL}
UNION ALL
SELECT DISTINCT 'custom_events', id, properties FROM custom_events WHERE {_BAD_JSON_SQL}
"""


def _rules_sql(feed: str, with_properties: bool) -> str:
    props = f", {_BAD_JSON_SQL} AS bad_properties" if with_properties else ", false AS bad_properties"
    return (
        f"SELECT '{feed}' AS feed, user_id IS NULL AS null_user, "
        f"time * 1000000 > epoch_us(loaded_at) AS future_time, "
        f"epoch_us(loaded_at) - time * 1000000 > 31536000000000 AS stale_time{props} FROM {feed}"
    )


QUARANTINE_BAD_EVENTS_SQL = f"""
WITH r AS (
  {_rules_sql('card_sends', False)}
  UNION ALL {_rules_sql('card_impressions', False)}
  UNION ALL {_rules_sql('card_clicks', False)}
  UNION ALL {_rules_sql('purchase_events', True)}
  UNION ALL {_rules_sql('custom_events', True)})
SELECT feed, reason, rows FROM (
  SELECT feed, 'null_user' AS reason, count(*) FILTER (WHERE null_user) AS rows FROM r GROUP BY feed
  UNION ALL SELECT feed, 'future_time', count(*) FILTER (WHERE future_time) FROM r GROUP BY feed
  UNION ALL SELECT feed, 'stale_time', count(*) FILTER (WHERE stale_time) FROM r GROUP BY feed
  UNION ALL SELECT feed, 'bad_properties', count(*) FILTER (WHERE bad_properties) FROM r GROUP BY feed
  UNION ALL SELECT feed, 'clean', count(*) FILTER (WHERE NOT (null_user OR future_time OR stale_time OR bad_properties))
            FROM r GROUP BY feed)
WHERE rows > 0
"""
