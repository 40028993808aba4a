"""The five engagement feeds: names, the columns each extraction needs, readers.

A source is a folder holding one Parquet dataset per feed, named
``<feed>.parquet`` (a file or a folder of part files). Readers are lazy:
Catalyst prunes each scan to the columns a plan uses and pushes filters
into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CARD_SENDS = "card_sends"
CARD_IMPRESSIONS = "card_impressions"
CARD_CLICKS = "card_clicks"
PURCHASE_EVENTS = "purchase_events"
CUSTOM_EVENTS = "custom_events"
CAMPAIGNS = "campaigns"

# All five event feeds, in landing order.
FEEDS = (CARD_SENDS, CARD_IMPRESSIONS, CARD_CLICKS, PURCHASE_EVENTS, CUSTOM_EVENTS)
# The three content-card feeds.
CARD_FEEDS = (CARD_SENDS, CARD_IMPRESSIONS, CARD_CLICKS)
# The four feeds the per-user rollup counts (custom events are landed only).
COUNTED_FEEDS = (CARD_SENDS, CARD_IMPRESSIONS, CARD_CLICKS, PURCHASE_EVENTS)
# Feeds that carry a platform column.
PLATFORM_FEEDS = (CARD_IMPRESSIONS, CARD_CLICKS, PURCHASE_EVENTS, CUSTOM_EVENTS)
# Feeds that carry a JSON properties column.
PROPERTIES_FEEDS = (PURCHASE_EVENTS, CUSTOM_EVENTS)

CARD_COLUMNS = ("user_id", "time", "content_card_id", "campaign_id")

# Raw-layer projection of each feed: the columns kept when landing.
RAW_COLUMNS = {
    CARD_SENDS: CARD_COLUMNS,
    CARD_IMPRESSIONS: CARD_COLUMNS,
    CARD_CLICKS: CARD_COLUMNS,
    PURCHASE_EVENTS: ("user_id", "time", "product_id", "properties"),
    CUSTOM_EVENTS: ("user_id", "time", "properties", "ad_id"),
}

# Raw table each feed lands in.
RAW_TABLES = {
    CARD_SENDS: "user_sends",
    CARD_IMPRESSIONS: "user_impressions",
    CARD_CLICKS: "user_clicks",
    PURCHASE_EVENTS: "user_purchases",
    CUSTOM_EVENTS: "user_behaviors",
}

# Columns a refresh needs from each source feed. The send feed also needs
# device_id, which its profile counts before landing drops it.
REQUIRED_COLUMNS = {
    CARD_SENDS: CARD_COLUMNS + ("device_id",),
    CARD_IMPRESSIONS: CARD_COLUMNS,
    CARD_CLICKS: CARD_COLUMNS,
    PURCHASE_EVENTS: RAW_COLUMNS[PURCHASE_EVENTS],
    CUSTOM_EVENTS: RAW_COLUMNS[CUSTOM_EVENTS],
}


def feed_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Batch read of one feed (or the campaign catalogue)."""
    return spark.read.parquet(feed_path(source_dir, name))


def register_feeds(spark: SparkSession, source_dir: str, names: Iterable[str] = FEEDS + (CAMPAIGNS,)) -> None:
    """Name each feed in the session (temporary views), so it can be read by name."""
    for name in names:
        read_feed(spark, source_dir, name).createOrReplaceTempView(name)


def read_feeds(
    spark: SparkSession, source_dir: str, names: Iterable[str] = FEEDS
) -> dict[str, DataFrame]:
    """Batch readers for several feeds, keyed by feed name."""
    return {name: read_feed(spark, source_dir, name) for name in names}


def _literal_glob(path: str) -> str:
    # The file stream source treats a plain path as the base folder of a
    # partitioned layout, which fails for a single file. A one-character
    # class turns the path into a glob that matches exactly itself.
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_feed(
    spark: SparkSession,
    source_dir: str,
    name: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one feed: new files appended to it become new rows."""
    path = feed_path(source_dir, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_literal_glob(path))


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Required names absent from ``df``; names match without regard to case."""
    have = {c.lower() for c in df.columns}
    return [c for c in required if c.lower() not in have]


class MissingColumnsError(ValueError):
    """A source feed lacks columns its extraction needs."""


def require_columns(feeds: Mapping[str, DataFrame], required: Mapping[str, Iterable[str]] = REQUIRED_COLUMNS) -> None:
    """Raise before anything is written when a feed lacks a required column."""
    problems = {
        name: missing_columns(feeds[name], cols)
        for name, cols in required.items()
        if name in feeds
    }
    problems = {k: v for k, v in problems.items() if v}
    if problems:
        detail = "; ".join(f"{k}: {', '.join(v)}" for k, v in problems.items())
        raise MissingColumnsError(f"source feeds lack required columns: {detail}")
