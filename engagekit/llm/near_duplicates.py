"""SimHash near-duplicates found with Golay codes.

A text's 64-bit fingerprint has a bit set where over half of its shingles' hashes
have it set. Two texts are near-duplicates when their fingerprints differ in at
most four bits, and groups are the connected components of these links.

**Finding the links.** A fingerprint is cut into three segments of at most 23
bits. Four differing bits spread over three segments leave two segments with at
most two of them. The perfect binary Golay code assigns every 23-bit word to
one of 4096 codewords at distance three or less. A word ``a`` has the codeword
``c(a)`` and, from its one-bit neighbours, up to five nearby ones; call them all
``K(a)``. Words at distance one have each other's ``c`` in ``K``, and words at
distance two share a neighbour, so their ``K`` meet. The keys (k, c(b)) for k in
K(a) and (c(a), k) for k in K(b) are therefore shared by any two fingerprints
whose segments a and b differ in two bits together. That makes about 30 keys of
24 bits for each fingerprint, and every link shares one.

**Bounded work.** Texts with equal fingerprints are one node. Within a key, the
fingerprints come sorted into one stream, and a group is linked by a spanning
forest, never by all of its pairs. Groups above a set size are not held in one
task: their fingerprints are grouped anew by the values halfway between them. Two
fingerprints four bits apart have a value two bits from both, and no value has more
than 2081 fingerprints that near.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.llm.batches import map_texts, offsets
from engagekit.llm.sized import KEY, named_again, row_keys, sized, with_row_keys
from engagekit.operators.identity import components

SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
# First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Groups up to this size are compared pair by pair in one array operation.
_SMALL = 8
# Fingerprints of one key that a task compares; larger groups are linked through halfway values.
MAX_GROUP = 1 << 17


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash over word shingles, with repeats; 0 for a text without words.

    Words are what ASCII white space separates, with A-Z in lower case. A text
    of fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    data, ends = b" ".join(words), offsets([len(w) + 1 for w in words])
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(data[i:j], SEED) for i, j in zip(ends.tolist(), (ends[k:] - 1).tolist())]
    total = np.zeros(64, dtype=np.int64)
    for a in range(0, len(hashes), 1 << 14):
        some = np.array(hashes[a : a + (1 << 14)], dtype="<u8").view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(some, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """The fingerprint of every whole text as ``simhash`` (a signed 64-bit integer), beside the ``keep`` columns."""

    def compute(texts: list[str]) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))]

    return map_texts(docs, keep, text_col, "simhash bigint", compute)


@functools.cache
def nearest_codewords() -> np.ndarray:
    """For each 23-bit word, the number of the codeword within three bits of it."""
    codewords = np.zeros(1, dtype=np.int64)
    for i in range(12):
        codewords = np.concatenate([codewords, codewords ^ GENERATOR << i])
    errors = np.array([sum(1 << i for i in at) for n in range(4) for at in combinations(range(23), n)])
    table = np.zeros(1 << 23, dtype=np.uint16)
    table[codewords[:, None] ^ errors] = np.arange(4096, dtype=np.uint16)[:, None]
    return table


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, index into ``prints``) such that any two fingerprints up to four bits apart share a key."""
    nearest = nearest_codewords()
    own, near = [], []
    for first, width in SEGMENTS:
        word = (prints >> np.uint64(first)).astype(np.int64) & (1 << width) - 1
        own.append(nearest[word].astype(np.int64))
        around = np.sort(nearest[word[:, None] ^ np.append(0, 1 << np.arange(width))].astype(np.int64), axis=1)
        new = np.ones(around.shape, dtype=bool)
        new[:, 1:] = around[:, 1:] != around[:, :-1]
        row, column = np.nonzero(new)
        near.append((row, around[row, column]))
    keys, rows = [], []
    for pair, (a, b) in enumerate(combinations(range(3), 2)):
        (row_a, near_a), (row_b, near_b) = near[a], near[b]
        other = near_b != own[b][row_b]  # (c(a), c(b)) is among the first kind already
        keys += [pair << 24 | near_a << 12 | own[b][row_a], pair << 24 | own[a][row_b][other] << 12 | near_b[other]]
        rows += [row_a, row_b[other]]
    return np.concatenate(keys), np.concatenate(rows)


def link_groups(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each run of equal keys, all fingerprints joined by steps of ``max_bits``."""
    cuts = np.flatnonzero(np.diff(keys)) + 1
    starts = np.concatenate([[0], cuts])
    size = np.diff(np.append(starts, len(keys)))
    small = np.repeat(size <= _SMALL, size)
    left, right = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for step in range(1, _SMALL):
        at = np.flatnonzero((keys[:-step] == keys[step:]) & small[:-step])
        at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        left.append(prints[at])
        right.append(prints[at + step])
    for k in np.flatnonzero(size > _SMALL):
        rest = prints[starts[k] : starts[k] + size[k]]
        while len(rest):  # search from one fingerprint after another; each is reached once
            front, rest = [rest[0]], rest[1:]
            while front and len(rest):
                centre = front.pop()
                close = np.bitwise_count(rest ^ centre) <= max_bits
                if close.any():
                    found = rest[close]
                    left.append(np.full(len(found), centre))
                    right.append(found)
                    front.extend(found)
                    rest = rest[~close]
    return np.concatenate(left), np.concatenate(right)


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between different ``simhash`` values, enough to connect all that ``max_bits`` steps join.

    ``max_bits`` is at most 4, which is what the keys are made for.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for a in range(0, len(values), 4096):
                keys, rows = golay_keys(values[a : a + 4096].view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[a : a + 4096][rows])], ["key", "simhash"])

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # the group that may go on in the next batch
        size, large = 0, None  # fingerprints held, and the key of a group that is too large

        def pairs(a: np.ndarray, b: np.ndarray | None = None) -> pa.RecordBatch:
            right = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), right], ["a", "b"])

        for batch in batches:
            keys, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if large is not None:
                more = int(np.searchsorted(keys, large, "right"))
                yield pairs(prints[:more])
                keys, prints = keys[more:], prints[more:]
            if not len(keys):
                continue
            large = None
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or held and held[-1][0][-1] != keys[-1]:
                held.append((keys[:cut], prints[:cut]))
                yield pairs(*link_groups(*map(np.concatenate, zip(*held)), max_bits))
                held, size = [], 0
            held.append((keys[cut:], prints[cut:]))
            size += len(keys) - cut
            if size > MAX_GROUP:
                yield pairs(np.concatenate([p for _, p in held]))
                held, size, large = [], 0, keys[-1]
        if held:
            yield pairs(*link_groups(*map(np.concatenate, zip(*held)), max_bits))

    keyed = prints.select("simhash").distinct().mapInArrow(spread, "key bigint, simhash bigint")
    grouped = keyed.repartition("key").sortWithinPartitions("key")
    # Pairs, and single fingerprints of the groups that are too large.
    found = grouped.mapInArrow(connect, "a bigint, b bigint").distinct().checkpoint()
    single = found.where(F.col("b").isNull()).select(F.col("a").alias("simhash"))
    return found.where(F.col("b").isNotNull()).union(halfway_links(single, max_bits))


def halfway_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """The same kind of links between different ``simhash`` values, by way of the values halfway between them.

    Each fingerprint goes to all values that differ from it in half of ``max_bits``,
    rounded up. Those within half rounded down are close enough to all others there.
    """
    near, far = ([sum(1 << i for i in at) for n in range(r + 1) for at in combinations(range(64), n)] for r in (max_bits // 2, -(-max_bits // 2)))
    masks, is_near = np.array(far, dtype=np.uint64), np.arange(len(far)) < len(near)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for a in range(0, len(values), 64):
                some = values[a : a + 64]
                columns = [(some[:, None] ^ masks).ravel().view(np.int64), np.repeat(some, len(masks)).view(np.int64), np.tile(is_near, len(some))]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["halfway", "simhash", "near"])

    placed = prints.mapInArrow(spread, "halfway bigint, simhash bigint, near boolean")
    first = F.min(F.when(F.col("near"), F.col("simhash"))).over(Window.partitionBy("halfway"))
    return placed.select(first.alias("a"), F.col("simhash").alias("b")).where(F.col("a") != F.col("b"))


def _rooted(docs: DataFrame, keep: Sequence[str], text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """The ``keep`` columns, ``simhash``, and ``_root``, which is the same for all rows of a group."""
    prints = fingerprints(docs, keep, text_col, shingle_words).checkpoint()
    roots = components(links(prints, max_bits)).select(F.col("node").alias("simhash"), "label")
    return prints.join(roots, "simhash", "left").withColumn("_root", F.coalesce("label", "simhash")).drop("label")


def groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """The near-duplicate group of every row.

    Returns the id, ``simhash`` and ``component_id``, the smallest id in the
    group. Texts without words have fingerprint 0 and group like any others; a
    group whose ids are all null has a null ``component_id``; repeated rows stay.
    """
    rooted = _rooted(docs, [id_col], text_col, shingle_words, max_bits)
    # Stored before the join, so that Spark can split the rows of a large group among tasks.
    least = sized(rooted.groupBy("_root").agg(F.min(id_col).alias("component_id")))
    return rooted.join(least, "_root").select(id_col, "simhash", "component_id")


def keep_one(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest id, null ids last.

    All rows whose texts are null, empty or without words are one group. Of repeated rows one stays.
    """
    keyed = row_keys(docs, id_col, text_col, id_col, text_col)
    rooted = _rooted(keyed, [id_col, *KEY], text_col, shingle_words, max_bits)
    first = F.min(F.struct(F.col(id_col).isNull().alias("a"), F.col(id_col).alias("b"), *KEY)).alias("first")
    chosen = rooted.groupBy("_root").agg(first).select(*[f"first.{k}" for k in KEY])
    # Rows repeated with their id and text have one key; the join has brought them together.
    return named_again(with_row_keys(docs, id_col, text_col).join(chosen, [*KEY]).dropDuplicates([*KEY]), docs)
