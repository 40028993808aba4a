"""How the filters of a corpus interact: what each one removes, in every order they may run in.

Every document is judged by all filters at once, which gives one of 32 patterns of
passes and failures. Counts of the patterns, for each part of the corpus, form a
2x2x2x2x2 tensor with one axis for each filter. Whatever an order of filters
does is a contraction of that tensor: filters that ran earlier select "pass" along
their axis, the filter at work "pass" or "fail", and later ones take all. So the texts are
read once, however many orders are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.batches import map_texts

# A: too few words. B: words repeat too much. C: too many capitals. D: symbols of
# markup or tables. E: a copy of a document with a smaller id.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOLS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

ORDERS = [*permutations(range(len(FILTERS)))]
# What a contraction takes along one axis, whose first entry counts passes.
PASS, FAIL, ALL = 0, 1, 2
_TAKEN = np.array([[1, 0], [0, 1], [1, 1]])
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failures(text: str) -> int:
    """The filters A to D that a text fails, as bits with A highest and room for E."""
    data = text.encode()
    words = data.split()  # bytes are cut at the six ASCII white-space characters only
    failed = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * (len(data) - len(data.translate(None, CAPITALS))) > MAX_CAPITAL_PERCENT * len(text),
        len(data.translate(None, SYMBOLS)) < len(data),
    )
    return sum(16 >> i for i, fails in enumerate(failed) if fails)


def judge(docs: DataFrame, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, part, fails) of every row: the bits of the filters that its whole text fails.

    A text is a copy if a row with a smaller id holds the same one. Rows without an id
    come after all others; rows that share id and text are not copies of each other.
    """

    def compute(texts: list[str]) -> list[pa.Array]:
        digests = [hashlib.blake2b(t.encode(), digest_size=16).digest() for t in texts]
        return [pa.array(map(failures, texts), pa.int32()), pa.array(digests, pa.binary())]

    inner = docs.select(F.col(id_col).alias("id"), F.coalesce(part_col, F.lit("")).alias("part"), F.col(text_col).alias("text"))
    seen = map_texts(inner, ["id", "part"], "text", "fails int, digest binary", compute).checkpoint()
    first = seen.groupBy("digest").agg(F.min("id").alias("first")).select(F.col("digest").alias("same"), "first", F.lit(0).alias("copy"))
    # Joined on text and id together: the copies of one text are spread by their ids.
    joined = seen.join(first, (F.col("digest") == F.col("same")) & F.col("id").eqNullSafe(F.col("first")), "left")
    return joined.select("id", "part", (F.col("fails") + F.coalesce("copy", F.lit(1))).alias("fails"))


def patterns(judged: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(part, fails, docs, good, toxic): documents with each pattern of failures, and those labelled good or toxic.

    Of several labels of one document the greatest counts.
    """
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
    known = known.agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return judged.join(known, "id", "left").groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("docs"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )


def contracted(tensor: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """Sums over a tensor (measure, one axis for each filter); ``taken`` (..., filter) says what to take along each axis."""
    chosen = np.moveaxis(_TAKEN[taken.reshape(-1, len(FILTERS))], 1, 0)
    return np.einsum("mabcde,ka,kb,kc,kd,ke->mk", tensor, *chosen, optimize=True).reshape(len(tensor), *taken.shape[:-1])


def interactions(tensor: np.ndarray) -> dict[str, np.ndarray]:
    """Each measure for every order and step, from counts of all, good and toxic documents."""
    orders, step = np.array(ORDERS), np.arange(len(FILTERS))
    place = np.argsort(orders, axis=1)[:, None, :]  # of each filter, in each order
    earlier, here = place < step[:, None], place == step[:, None]
    removed, good_lost, toxic_lost = contracted(tensor, np.where(here, FAIL, np.where(earlier, PASS, ALL)))
    shapley = np.array([removed[orders == f].sum() for f in step])
    return {
        "kept": contracted(tensor[:1], np.where(here | earlier, PASS, ALL))[0],
        "removed": removed,
        "redundant": contracted(tensor[:1], np.where(here, FAIL, ALL))[0] - removed,
        "unique_fails": contracted(tensor[:1], np.where(here, FAIL, PASS))[0],
        "good_lost": good_lost,
        "toxic_lost": toxic_lost,
        "shapley": shapley[orders],
    }


def audit(counts: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step, from ``patterns``.

    ``kept`` documents are left after the step and ``removed`` ones go in it, of which
    ``good_lost`` and ``toxic_lost`` have that label. ``redundant`` ones fail its filter but
    went earlier, and ``unique_fails`` fail no other. ``shapley`` sums what the
    filter removes over all orders. An empty corpus has no parts.
    """
    names = ["".join(FILTERS[f] for f in order) for order in ORDERS]

    def part_rows(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tensor = np.zeros((3, 2 ** len(FILTERS)), dtype=np.int64)
        tensor[:, rows["fails"]] = rows[["docs", "good", "toxic"]].to_numpy().T
        found = interactions(tensor.reshape(3, *[2] * len(FILTERS)))
        steps = np.arange(1, len(FILTERS) + 1)
        out = {"part": key[0], "filter_order": np.repeat(names, len(steps)), "step": np.tile(steps, len(names))}
        return pd.DataFrame(out | {name: found[name].ravel() for name in MEASURES})

    columns = ["part string", "filter_order string", "step int", *[f"{m} bigint" for m in MEASURES]]
    return counts.groupBy("part").applyInPandas(part_rows, ", ".join(columns))
