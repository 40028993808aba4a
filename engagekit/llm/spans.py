"""Spans of text as column expressions: find, order, write down and cut out.

A span is a struct of ``start`` and ``end`` (code points, end exclusive) and ``kind``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arrays grow by copying, so long ones are built from blocks of so many items.
_BLOCK = 256
_FOUND = "array<struct<start:int,end:int,kind:string,value:string>>"


def _blocks(items: Column) -> Column:
    """The array cut into consecutive blocks; inside the function, ``items`` is evaluated once."""

    def cut(whole: Column) -> Column:
        starts = F.when(F.size(whole) > 0, F.sequence(F.lit(1), F.size(whole), F.lit(_BLOCK)))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.slice(whole, i, _BLOCK))

    return F.flatten(F.transform(F.array(items), cut))


def find_spans(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` with their text in ``value``.

    Positions follow from the lengths of the matches and of the text between them.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    empty = F.array().cast(_FOUND)

    def step(state: Column, piece: Column) -> Column:
        begin = (state["at"] + F.length(piece["gap"])).cast("int")
        end = (begin + F.length(piece["match"])).cast("int")
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), piece["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    def add_block(state: Column, block: Column) -> Column:
        start = F.struct(state["at"].alias("at"), empty.alias("found"))
        return F.aggregate(
            block, start, step, lambda s: F.struct(s["at"].alias("at"), F.concat(state["blocks"], F.array(s["found"])).alias("blocks"))
        )

    whole = F.filter(pieces, lambda p: p["match"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_FOUND}>").alias("blocks"))
    found = F.aggregate(_blocks(whole), start, add_block, lambda s: F.flatten(s["blocks"]))
    return F.when(F.size(matches) > 0, found).otherwise(empty)


def written(spans: Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of each span, comma-joined, by start and then by the order of ``kinds``."""
    order = F.array(*[F.lit(k) for k in kinds])
    keyed = F.transform(
        spans, lambda s: F.struct(s["start"].alias("a"), F.array_position(order, s["kind"]).alias("b"), s["end"].alias("c"), s["kind"].alias("d"))
    )
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["d"], s["a"], s["c"])), ",")


def replaced(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans, the first one's name stands."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("a"), s["end"].alias("b"), s["kind"].alias("k"))))
    none = F.array().cast("array<string>")

    def add_block(state: Column, block: Column) -> Column:
        # Only this block's stretch of the text is searched for its spans.
        stop = F.greatest(state["at"], F.array_max(F.transform(block, lambda s: s["b"])))
        stretch = text.substr(state["at"] + 1, stop - state["at"])

        def step(inner: Column, span: Column) -> Column:
            gap = inner["stretch"].substr(inner["at"] - state["at"] + 1, F.greatest(span["a"] - inner["at"], F.lit(0)))
            new = F.concat(gap, F.lit("["), span["k"], F.lit("]"))
            parts = F.when(span["a"] >= inner["at"], F.concat(inner["parts"], F.array(new))).otherwise(inner["parts"])
            return F.struct(F.greatest(inner["at"], span["b"]).alias("at"), inner["stretch"].alias("stretch"), parts.alias("parts"))

        def finish(inner: Column) -> Column:
            parts = F.concat(state["parts"], F.array(F.array_join(inner["parts"], "")))
            return F.struct(inner["at"].alias("at"), parts.alias("parts"))

        return F.aggregate(block, F.struct(state["at"].alias("at"), stretch.alias("stretch"), none.alias("parts")), step, finish)

    def join(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), text.substr(state["at"] + 1, F.length(text)))

    return F.aggregate(_blocks(ordered), F.struct(F.lit(0).alias("at"), none.alias("parts")), add_block, join)
