"""Move texts through Python in Arrow batches, a bounded number of characters at a time."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Characters handled by one round of array operations: their arrays stay in
# the processor's cache, and memory does not follow the batch size.
CHUNK_CHARS = 1 << 18
# Characters whose words are counted together before Spark adds the counts up.
COUNTED_CHARS = 1 << 22


def map_texts(
    df: DataFrame, keep: Sequence[str], text_col: str, new: str, compute: Callable[[list[str]], list[pa.Array]]
) -> DataFrame:
    """The ``keep`` columns of ``df`` beside new columns computed from its texts.

    ``new`` declares the new columns (DDL) and ``compute`` returns one Arrow
    array for each, given a list of texts without nulls. Kept columns pass
    through untouched, so large integers and nulls survive.
    """
    kept = [*keep]
    # A kept text column travels to Python once.
    source = df.select(*kept) if text_col in kept else df.select(*kept, F.col(text_col).alias("_text"))
    at = kept.index(text_col) if text_col in kept else len(kept)
    schema = StructType([*source.schema.fields[: len(kept)], *StructType.fromDDL(new).fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *compute(texts)], names)

    return source.mapInArrow(run, schema)


def count_words(df: DataFrame, text_col: str, words: Callable[[str], Iterable[bytes]]) -> DataFrame:
    """(word binary, n bigint): how often each of the words that ``words`` finds occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(0).to_pylist()]
            for a, b in chunks(texts, COUNTED_CHARS):
                found: Counter[bytes] = Counter()
                for text in texts[a:b]:
                    found.update(words(text))
                columns = [pa.array([*found], pa.binary()), pa.array([*found.values()], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["word", "n"])

    return df.select(text_col).mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def chunks(texts: Sequence[str], max_chars: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts with about ``max_chars`` characters each, at least one text."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > max_chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def offsets(lengths: Sequence[int]) -> np.ndarray:
    """Start of each item and the end of the last, for items laid end to end."""
    out = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=out[1:])
    return out
