"""How far each feed has been landed, so that full and incremental landing agree.

The mark of a feed is the greatest ``loaded_at`` in its raw table. A feed without a
mark is landed whole, replacing its raw table. Full landing therefore removes the
marks before it replaces the tables, and sets them afterwards: whenever it stops,
the next run of either kind leaves each source row exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from engagekit.plans.erasure import without_erased
from engagekit.sources.catalog import Layer, run_concurrently
from engagekit.sources.feeds import RAW_TABLES

MARKS_TABLE = "landing_marks"
MARKS_SCHEMA = "feed string, loaded_at timestamp"


def read_marks(spark: SparkSession, raw: Layer) -> dict[str, datetime]:
    """The stored mark of each feed; the table holds one row per feed."""
    try:
        return {r["feed"]: r["loaded_at"] for r in raw.read(spark, MARKS_TABLE).collect()}
    except AnalysisException:
        return {}


def write_marks(spark: SparkSession, raw: Layer, marks: Mapping[str, datetime]) -> None:
    raw.overwrite(spark, spark.createDataFrame(sorted(marks.items()), MARKS_SCHEMA), MARKS_TABLE)


def observed(df: DataFrame, feed: str) -> tuple[DataFrame, Callable[[], datetime | None]]:
    """``df``, and a function that returns its greatest arrival time once it has been written."""
    if "loaded_at" not in df.columns:
        return df, lambda: None
    seen = Observation(f"landing_{feed}")
    return df.observe(seen, F.max("loaded_at").alias("mark")), lambda: seen.get.get("mark")


def replace_raw(
    spark: SparkSession, raw: Layer, feeds: Mapping[str, DataFrame], rows: Callable[[DataFrame, str], DataFrame]
) -> None:
    """Replace the feeds' raw tables with ``rows(feed's DataFrame, feed)``, and move their marks along.

    Erased users are left out.
    """
    feeds = without_erased(spark, feeds, raw)
    marks = read_marks(spark, raw)
    kept = {feed: mark for feed, mark in marks.items() if feed not in feeds}
    if kept != marks:
        write_marks(spark, raw, kept)
    raw.ensure(spark)

    def replace(feed: str, df: DataFrame) -> datetime | None:
        watched, mark = observed(df, feed)
        raw.overwrite(spark, rows(watched, feed), RAW_TABLES[feed])
        return mark()

    new = run_concurrently({feed: (lambda f=feed, d=df: replace(f, d)) for feed, df in feeds.items()})
    write_marks(spark, raw, kept | {feed: mark for feed, mark in new.items() if mark is not None})
