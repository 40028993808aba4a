"""Helpers for joins: with tables of a size that is checked first, and on keys that identify a row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A table may be broadcast if its values, written out, take no more than this.
BROADCAST_BYTES = 32 << 20
# No table with more rows is that small, so only smaller ones are measured.
_LEAST_ROW = 16


def sized(table: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``table``, stored, and marked for broadcast only if it has at most ``max_bytes``.

    Beyond that size a join with it is an ordinary shuffled join, whose hot keys Spark can split.
    """
    stored = table.checkpoint()
    if stored.count() > max_bytes // _LEAST_ROW:
        return stored
    width = F.octet_length(F.struct(*stored.columns).cast("string"))
    held = stored.agg(F.sum(width)).first()[0] or 0
    return F.broadcast(stored) if held <= max_bytes else stored


KEY = ("_id_key", "_text_key")


def row_keys(docs: DataFrame, id_col: str, text_col: str, *used: str) -> DataFrame:
    """The ``used`` columns, beside hashes of id and text that tell rows apart even where ids are null or repeated."""
    return docs.select(*used, F.xxhash64(id_col).alias(KEY[0]), F.xxhash64(text_col).alias(KEY[1]))


def with_row_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with the same hashes, and numbers for names, which clash with no other column."""
    names = numbers(docs)
    by_name = dict(zip(docs.columns, names))
    return docs.toDF(*names).withColumns({KEY[0]: F.xxhash64(by_name[id_col]), KEY[1]: F.xxhash64(by_name[text_col])})


def numbers(docs: DataFrame) -> list[str]:
    return [f"_column{i}" for i in range(len(docs.columns))]


def named_again(keyed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` alone, under their own names."""
    return keyed.select(*numbers(docs)).toDF(*docs.columns)
