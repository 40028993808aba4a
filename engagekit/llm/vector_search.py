"""Exact top-k inner products over a bit-sliced index.

Vectors are quantised to integers. A block of the index stores each attribute as
bit slices: bitmap j holds bit j of the attribute for every row of the block. The
scores of all rows for a query are sums of such bitmaps at their weights, computed
by carry-save adders, so they come out as bit slices too. The top rows are then
selected from the most significant slice downward (O'Neil and Quass, SIGMOD 1997),
and rows that tie at the boundary are settled by their id.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
BLOCK_ROWS = 16_384
# Queries are small next to a block of the index, which is copied for every so many of them.
QUERY_ROWS = 4096


def quantise(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """(id, q) with each component x as the integer floor(scale * x).

    Rows with a null id, a null or empty vector, or a null or non-finite component
    are left out. A row repeated with its id counts once.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    q = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return rows.select(F.col(id_col).alias("id"), q.alias("q"))


def build_slices(values: np.ndarray, low: int, bits: int) -> np.ndarray:
    """Bitmaps of ``values - low``: (bit, attribute, 64 rows to a word)."""
    rows = -(-len(values) // 64) * 64
    shifted = np.zeros((values.shape[1], rows), dtype=np.uint64)
    shifted[:, : len(values)] = (values - low).T.astype(np.uint64)
    planes = [np.packbits((shifted >> np.uint64(j) & np.uint64(1)).astype(bool), axis=1, bitorder="little") for j in range(bits)]
    return np.stack(planes).view(np.uint64)


def score_slices(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Bit slices of sum(|w| * x), where x is the attribute, or its complement for negative w."""
    bits = len(slices)
    signed = slices ^ np.where(weights < 0, ~np.uint64(0), np.uint64(0))[:, None]
    size = np.abs(weights)
    parts = [np.flatnonzero(size >> j & 1) for j in range(int(size.max()).bit_length())]
    out: list[np.ndarray] = []
    carried: list[np.ndarray] = []
    place = 0
    while place < bits + len(parts) or carried:
        terms = [signed[place - j][parts[j]] for j in range(len(parts)) if 0 <= place - j < bits] + carried
        column = np.concatenate(terms) if terms else slices[0, :0]
        carried = []
        while len(column) > 2:  # full adders: three bitmaps become a sum and a carry
            n = len(column) // 3
            a, b, c = column[:n], column[n : 2 * n], column[2 * n : 3 * n]
            either = a ^ b
            carried.append(a & b | either & c)
            column = np.concatenate([either ^ c, column[3 * n :]])
        if len(column) == 2:
            carried.append((column[0] & column[1])[None])
            column = column[:1] ^ column[1:]
        out.append(column[0] if len(column) else np.zeros(slices.shape[2], np.uint64))
        place += 1
    return out


def select_top(scores: Sequence[np.ndarray], rows: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best rows of the bitmap ``rows``; ties go to the first rows."""
    sure, tied = np.zeros_like(rows), rows
    for plane in reversed(scores):
        high = tied & plane
        found = int(np.bitwise_count(sure | high).sum())
        if found > k:
            tied = high
        else:
            sure, tied = sure | high, tied & ~plane
            if found == k:
                break

    def positions(bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))

    certain = positions(sure)
    return np.concatenate([certain, positions(tied)[: k - len(certain)]]) if len(certain) < k else certain


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE
) -> DataFrame:
    """The k best other rows for every row for which ``is_query`` holds.

    Returns query_id, rank (from 1), the candidate's id and the integer inner
    product as score, highest first, ties to the smaller id. Vectors are compared
    with those of the same length. Queries without candidates have no rows.
    """
    rows = quantise(vectors, id_col, vector_col, scale).withColumn("size", F.size("q"))
    marked = quantise(vectors.where(is_query), id_col, vector_col, scale).withColumn("size", F.size("q"))
    # One row for each length of vector.
    shape = rows.groupBy("size").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.array_min("q")).alias("low"), F.max(F.array_max("q")).alias("high")
    )
    queries = marked.groupBy("size").agg(F.count(F.lit(1)).alias("n_queries"))
    shape = shape.join(queries, "size").select(
        "size", "low", "high", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"), F.ceil(F.col("n_queries") / QUERY_ROWS).alias("parts")
    )
    dealt = F.xxhash64("id")
    blocks = rows.join(F.broadcast(shape), "size").withColumn("block", F.pmod(dealt, "blocks"))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        first = frame.iloc[0]
        values = np.stack(frame["q"].to_numpy()).astype(np.int64)
        whole = np.unique(np.column_stack([frame["id"].to_numpy(np.int64), values]), axis=0)  # by id, repeats once
        bits = max(1, int(first["high"] - first["low"]).bit_length())
        slices = build_slices(whole[:, 1:], int(first["low"]), bits)
        packed = [first["size"], first["block"], first["parts"], first["low"], bits, whole[:, 0].tobytes(), slices.tobytes()]
        return pd.DataFrame([packed], columns=["size", "block", "parts", "low", "bits", "ids", "slices"])

    index = blocks.groupBy("size", "block").applyInPandas(
        pack, "size int, block long, parts long, low long, bits int, ids binary, slices binary"
    )
    # The query set meets the index in blocks: each group is one block of rows and one part of the queries.
    keys = ["size", "block", "part"]
    index = index.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    asked = marked.distinct().join(F.broadcast(shape), "size").withColumn("part", F.pmod(dealt, "parts"))
    asked = asked.select("id", "q", "size", "part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"))

    def search(asked: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, block in index.iterrows():
            ids = np.frombuffer(block["ids"], np.int64)
            slices = np.frombuffer(block["slices"], np.uint64).reshape(block["bits"], block["size"], -1)
            every = np.packbits(np.arange(slices.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)
            for query, q in zip(asked["id"], asked["q"]):
                weights = np.asarray(q, dtype=np.int64)
                scores = score_slices(slices, weights)
                others = every.copy()
                for at in range(*np.searchsorted(ids, [query, query + 1])):
                    others[at // 64] &= ~(np.uint64(1) << np.uint64(at % 64))
                at = select_top(scores, others, k)
                total = np.zeros(len(at), dtype=np.int64)
                for j, plane in enumerate(scores):
                    total += (plane[at // 64] >> (at % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64) << j
                # Undo the shift of the attributes and the complements.
                fixed = int(block["low"]) * int(weights.sum()) + int(weights[weights < 0].sum()) * ((1 << int(block["bits"])) - 1)
                found.append(pd.DataFrame({"query_id": query, "id": ids[at], "score": total + fixed}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    best = asked.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInPandas(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
