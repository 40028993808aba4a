"""Find benchmark items inside documents by MinHash containment search.

An item is contained in a document when at least 80% of the item's different
five-word shingles occur in it. Comparing whole signatures would drown a short item
in a long document, so the search is asymmetric: an item is represented by its
smallest shingle hashes (a bottom-k MinHash sketch), and documents are looked up by
all of theirs. Items are partitioned by size, and a partition's k is one more than the
shingles that an item of its largest size may lack. At least one sketched shingle of a
contained item is therefore in the document: the search misses nothing, and exact
containment of the shingles' text decides.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.llm.sized import KEY, named_again, row_keys, sized, with_row_keys

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Letters of scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}]"


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case, and single letters of scripts without spaces; none for a null text."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $0 ")
    parts = F.split(spaced, r"[^\p{L}\p{N}]+")
    return F.filter(parts, lambda w: w != "")


def _shingles(words: Column, make, n: int) -> Column:
    """``make`` of every run of n words; an empty array for shorter texts."""
    starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - (n - 1)))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: make(F.slice(words, i, n)))


def _joined(shingle: Column) -> Column:
    return F.array_join(shingle, " ")


def sketches(items: DataFrame, id_col: str, text_col: str, n: int, containment: float) -> DataFrame:
    """(item, shingles, minima): an item's different shingles, and its sketch for its size partition."""
    split = items.select(F.col(id_col).alias("_item"), words(F.col(text_col)).alias("_w"))
    parts = split.select("_item", "_w", F.array_distinct(_shingles(F.col("_w"), _joined, n)).alias("_shingles"))
    hashes = F.array_sort(F.array_distinct(_shingles(F.col("_w"), F.xxhash64, n)))
    # Partitions double in size; rounding up allows for inexact products.
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("_shingles"))))
    k = F.floor(largest * (1 - containment) + 1e-9).cast("int") + 1
    return parts.where(F.size("_shingles") > 0).select("_item", "_shingles", F.slice(hashes, 1, k).alias("_minima"))


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Every pair of a document and an item that it contains.

    Returns the ``keep`` columns, the item's id and ``containment``, the share of
    the item's different shingles found in the document. Items and documents of
    fewer words than a shingle match nothing. Repeated rows give one pair.
    """
    found = sized(sketches(items, item_col, item_text_col, shingle_words, containment))
    minima = sized(found.select("_item", F.explode("_minima").alias("_hash")))
    # The look-up carries a hash of each text, not its words, whichever way the join is done.
    text_key = F.xxhash64(text_col).alias("_text_hash")
    split = docs.select(text_key, words(F.col(text_col)).alias("_w"))
    hashes = split.select("_text_hash", F.explode(_shingles(F.col("_w"), F.xxhash64, shingle_words)).alias("_hash"))
    candidates = sized(hashes.join(minima, "_hash").select("_text_hash", "_item").distinct())
    matched = docs.select(*keep, F.col(text_col).alias("_text"), text_key).join(candidates, "_text_hash")
    split = matched.select(*keep, F.col("_item").alias("_candidate"), words(F.col("_text")).alias("_w"))
    pairs = split.join(found, F.col("_candidate").eqNullSafe(F.col("_item")))
    shared = F.size(F.array_intersect("_shingles", _shingles(F.col("_w"), _joined, shingle_words)))
    share = (shared / F.size("_shingles")).alias("containment")
    near = pairs.select(*keep, F.col("_item").alias(item_col), share).where(F.col("containment") >= containment)
    return near.groupBy(*keep, item_col).agg(F.max("containment").alias("containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain none of the items, unchanged.

    Null and empty texts contain none. Repeated rows stay or go together.
    """
    keyed = row_keys(docs, id_col, text_col, text_col)
    found = sized(contained_items(keyed, items, KEY, text_col).select(*KEY).distinct())
    return named_again(with_row_keys(docs, id_col, text_col).join(found, [*KEY], "left_anti"), docs)
