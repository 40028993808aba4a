"""Incremental maintenance: append newly arrived rows, merge new counts.

``land_new_rows`` keeps a per-feed arrival high-water mark (the greatest
``loaded_at`` landed so far) in a small marks table and appends only rows
that arrived after it. ``merge_user_events`` adds the per-user counts of
newly arrived rows to an existing per-user table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.operators.extract import extract
from engagekit.operators.rollups import USER_COUNT_COLUMNS, user_events
from engagekit.plans.erasure import without_erased
from engagekit.plans.marks import observed, read_marks, replace_raw, write_marks
from engagekit.plans.refresh import AGG_USER_EVENTS, table_counts
from engagekit.sources.catalog import Layer, run_concurrently
from engagekit.sources.feeds import RAW_TABLES, REQUIRED_COLUMNS, require_columns


def land_new_rows(spark: SparkSession, feeds: Mapping[str, DataFrame], raw: Layer) -> DataFrame:
    """Append each feed's rows newer than its mark to its raw table, then advance the mark.

    A feed without a mark is landed whole and replaces its table. Otherwise the
    new rows form an increment named after the mark they follow. Marks advance
    only after the rows are written: a run that stops is repeated from the same
    mark, and its increment replaces the earlier attempt, so no row is lost or
    landed twice. A run that finds no new rows leaves the tables as they are.
    Erased users are left out. Returns the rows now in each raw table.
    """
    require_columns(feeds, {f: tuple(REQUIRED_COLUMNS[f]) + ("loaded_at",) for f in feeds})
    marks = read_marks(spark, raw)
    if whole := {feed: df for feed, df in feeds.items() if feed not in marks}:
        replace_raw(spark, raw, whole, extract)
    feeds = without_erased(spark, feeds, raw)

    def append_new(feed: str, df: DataFrame):
        fresh, mark = observed(df.where(F.col("loaded_at") > F.lit(marks[feed])), feed)
        raw.write_increment(spark, extract(fresh, feed), RAW_TABLES[feed], marks[feed].strftime("%Y%m%dT%H%M%S%f"))
        return mark()

    tops = run_concurrently(
        {feed: (lambda feed=feed, df=df: append_new(feed, df)) for feed, df in feeds.items() if feed in marks}
    )
    if tops := {feed: top for feed, top in tops.items() if top is not None}:
        write_marks(spark, raw, read_marks(spark, raw) | tops)
    return table_counts(spark, raw, [RAW_TABLES[f] for f in feeds])


def _keyed(df: DataFrame) -> DataFrame:
    """Per-user rows with the merge key: user id, or for NULL users the feed whose count is set."""
    feed_of_null = F.when(
        F.col("user_id").isNull(),
        F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(i)) for i, c in enumerate(USER_COUNT_COLUMNS)]),
    )
    return df.select("user_id", feed_of_null.alias("_null_feed"), *USER_COUNT_COLUMNS)


def merge_counts(existing: DataFrame, delta: DataFrame) -> DataFrame:
    """Add ``delta`` counts to ``existing`` per user (NULL + n = n); new users are inserted."""
    both = _keyed(existing).unionByName(_keyed(delta))
    sums = [F.sum(c).cast("bigint").alias(c) for c in USER_COUNT_COLUMNS]
    return both.groupBy("user_id", "_null_feed").agg(*sums).select("user_id", *USER_COUNT_COLUMNS)


def merge_user_events(
    spark: SparkSession, new_rows: Mapping[str, DataFrame], processed: Layer, table: str = AGG_USER_EVENTS
) -> DataFrame:
    """Add the per-user counts of ``new_rows`` (the four count feeds) to ``table``, and return it.

    The counts the table starts from and those of each merge are kept as its parts, a
    merge under a fingerprint of the rows it counts. The table is replaced by their sum. So
    merging the same rows again changes nothing, and a merge that stopped anywhere is
    completed by the next. Publishing the table anew ends its parts.
    """
    fingerprints = []
    for df in new_rows.values():
        seen = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")))
        fingerprints.append(str(tuple(seen.first())))
    name = hashlib.sha256("|".join(fingerprints).encode()).hexdigest()[:24]
    new, parts = user_events(*new_rows.values()), processed.parts(table)
    stored = processed.find(spark, parts)
    # The table is replaced only after the first merge is stored, so until then it is still the start.
    if stored is None or stored.where(F.col("part") != _START).isEmpty():
        start = processed.find(spark, table)
        start = new.limit(0) if start is None else start
        processed.overwrite(spark, start.withColumn("part", F.lit(_START)), parts)
    processed.write_increment(spark, new.withColumn("part", F.lit(name)), parts, f"merge-{name}")
    stored = processed.read(spark, parts).drop("part")
    processed.overwrite(spark, merge_counts(stored, stored.limit(0)), table, keep_parts=True)
    return processed.read(spark, table)


_START = "start"
