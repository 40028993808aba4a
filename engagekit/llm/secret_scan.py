"""Secrets in text, judged by how many owners share them.

Patterns find values assigned to names like ``password``, access key ids and long
hexadecimal strings. Further long values of mixed characters are candidates only.
Each value's hash is counted over the corpus by different repositories and owners:
values that many owners share are examples copied from documentation, while a value
that stays with one owner looks like a live credential.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.llm.sized import KEY, named_again, numbers, row_keys, sized, with_row_keys
from engagekit.llm.spans import find_spans, replaced

KINDS = ("assign", "access", "hex")
OPAQUE = "opaque"
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 12
# Runs of 18 characters or more, and of 16 or more: shorter runs fail as wholes.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
# A long run that holds a capital, a small letter and a digit.
MIXED = r"(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{24,}"
# A value in the hands of so many owners, or repositories, is a copied example.
EXAMPLE_OWNERS, EXAMPLE_REPOSITORIES = 3, 5


def base_spans(text: Column) -> Column:
    """The spans of the three kinds, each with its secret in ``value``."""
    assigned = F.transform(
        find_spans(text, ASSIGN, "assign"), lambda s: s.withField("value", F.regexp_extract(s["value"], ASSIGN, 2))
    )
    long_enough = F.filter(assigned, lambda s: F.length(s["value"]) >= ASSIGNED_CHARS)
    return F.concat(long_enough, find_spans(text, ACCESS, "access"), find_spans(text, HEX, "hex"))


def scan(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    owner_cols: Sequence[str] = ("source",),
    repository_cols: Sequence[str] = ("source", "lang"),
) -> DataFrame:
    """The secrets of every row, beside the ``keep`` columns.

    ``base`` holds the pattern spans and ``extra`` the candidates that look live or
    have one owner only; each span has ``live``, false for copied examples. Null and
    empty texts have no spans. A null owner or repository column counts as a value
    of its own. Repeated rows stay, and add no owners.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = base_spans(text)
    found = docs.select(
        *[F.col(c).alias(f"_keep{i}") for i, c in enumerate(keep)],
        F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in owner_cols]).alias("_owner"),
        F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in repository_cols]).alias("_repository"),
        base.alias("_base"),
        find_spans(text, MIXED, OPAQUE).alias("_mixed"),
    )
    # Stored once: what follows needs no text, and each row keeps its number.
    found = found.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    apart = F.filter("_mixed", lambda m: ~F.exists("_base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    spans = found.where((F.size("_base") > 0) | (F.size("_mixed") > 0)).select(
        "_row", "_owner", "_repository", F.explode(F.concat("_base", apart)).alias("s")
    )
    spans = spans.withColumn("_hash", F.xxhash64("s.value"))
    holders = spans.select("_hash", "_owner", "_repository").distinct().groupBy("_hash").agg(
        F.count_distinct("_owner").alias("_owners"), F.count_distinct("_repository").alias("_repositories")
    )
    # Stored before the join, so that Spark can split the spans of a widely copied secret among tasks.
    judged = spans.join(sized(holders), "_hash").select(
        "_row",
        F.struct(
            "s.start", "s.end", "s.kind",
            ((F.col("_owners") < EXAMPLE_OWNERS) & (F.col("_repositories") < EXAMPLE_REPOSITORIES)).alias("live"),
            (F.col("_owners") == 1).alias("own"),
        ).alias("s"),
    )
    by_row = judged.groupBy("_row").agg(F.collect_list("s").alias("_spans"))
    none = F.array().cast("array<struct<start:int,end:int,kind:string,live:boolean,own:boolean>>")
    joined = found.select("_row", *[f"_keep{i}" for i in range(len(keep))]).join(by_row, "_row", "left")
    joined = joined.withColumn("_spans", F.coalesce("_spans", none))
    return joined.select(
        *[F.col(f"_keep{i}").alias(c) for i, c in enumerate(keep)],
        F.filter("_spans", lambda s: s["kind"] != OPAQUE).alias("base"),
        F.filter("_spans", lambda s: (s["kind"] == OPAQUE) & (s["live"] | s["own"])).alias("extra"),
    )


def redact(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_cols: Sequence[str] = ("source",),
    repository_cols: Sequence[str] = ("source", "lang"),
) -> DataFrame:
    """``docs`` with live-looking secrets replaced by their kind in brackets; copied examples stay.

    Null and empty texts stay as they are, and so does the number of repeated rows.
    """
    keyed = row_keys(docs, id_col, text_col, *dict.fromkeys([text_col, *owner_cols, *repository_cols]))
    spans = scan(keyed, KEY, text_col, owner_cols, repository_cols).select(
        *KEY, F.filter(F.concat("base", "extra"), lambda s: s["live"]).alias("_live")
    )
    live = sized(spans.where(F.size("_live") > 0).dropDuplicates([*KEY]))
    joined = with_row_keys(docs, id_col, text_col).join(live, [*KEY], "left")
    column = numbers(docs)[docs.columns.index(text_col)]
    text = F.when(F.col("_live").isNull(), F.col(column)).otherwise(replaced(F.col(column), F.col("_live")))
    return named_again(joined.withColumn(column, text), docs)
