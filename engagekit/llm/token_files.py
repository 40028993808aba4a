"""Token ids as Parquet files that can be read in part.

Each file holds documents in ascending order of id: the document's id and number
of tokens, delta-encoded, and its token ids as a dictionary-encoded list column.
Row groups and pages are small, and the files carry page indexes, so readers can
fetch the lengths alone, or the tokens of a range of documents.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from engagekit.llm.batches import chunks, map_texts, offsets
from engagekit.llm.byte_bpe import read_file

# Letters of Latin-1, none of which composes with another, and ASCII marks after them.
# The tokenizer lowers the letters, and cuts such a word between the two and nowhere else.
_PLAIN = "^([A-Za-zÀ-ÖØ-öø-ÿ]+)([[:punct:]]*)$"
_LATIN = re.compile("[a-zß-öø-ÿ]+")
# Characters whose words are looked up together, each different one once.
_CHUNK_CHARS = 1 << 22
_CACHED_WORDS = 400_000


def _byte_letter(byte: int) -> str:
    """The character by which a byte-level vocabulary writes a byte of 0x80 or more."""
    hidden = [*range(0x21), *range(0x7F, 0xA1), 0xAD]  # these have no visible character of their own
    return chr(0x100 + hidden.index(byte)) if byte in hidden else chr(byte)


_BYTE_LETTERS = {c: "".join(map(_byte_letter, chr(c).encode())) for c in range(0xDF, 0x100)}

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10


def write_options(id_col: str = "doc_id") -> dict[str, str]:
    """Parquet settings: delta encoding for ids and lengths, a dictionary for tokens."""
    return {
        "compression": "zstd",
        "parquet.writer.version": "PARQUET_2_0",
        f"parquet.enable.dictionary#{id_col}": "false",
        "parquet.enable.dictionary#n_tokens": "false",
        "parquet.block.size": str(ROW_GROUP_BYTES),
        "parquet.page.size": str(PAGE_BYTES),
    }


def _by_word(texts: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Encode each different word of the texts once, and put the texts together from them."""
    words = pc.ascii_split_whitespace(texts)
    found = words.values.dictionary_encode()
    coded = encode(found.dictionary).take(found.indices)
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, coded), pa.scalar(b"", coded.type))


class WordEncoder:
    """The library's encoding of whole texts, put together from words that it has encoded before.

    The tokenizer drops white space and never joins what it separates.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        out: list[bytes] = []
        for a, b in chunks(texts, _CHUNK_CHARS):
            out += _by_word(pa.array(texts[a:b], pa.large_string()), self._encode_words).to_pylist()
        return out

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Look words up without their capitals and last marks, so that the cache holds each once."""
        plain = pc.replace_substring_regex(pc.utf8_lower(words), _PLAIN, r"\1 \2")
        return _by_word(pc.if_else(pc.match_substring_regex(words, _PLAIN), plain, words), self._look_up)

    def _look_up(self, found: pa.Array) -> pa.Array:
        if len(self.cache) > _CACHED_WORDS:
            # Words that are not met again before the next time are forgotten then.
            self.cache, self.older = {}, self.cache
        words = found.to_numpy(zero_copy_only=False).tolist()
        coded = [*map(self.cache.get, words)]
        if missing := [i for i, known in enumerate(coded) if known is None]:
            self._add([words[i] for i in missing])
            for i in missing:
                coded[i] = self.cache[words[i]]
        return pa.array(coded, pa.large_binary())

    def _add(self, words: list[str]) -> None:
        tokenize, rest = self.tokenizer.model.tokenize, []
        for word in words:
            known = self.older.get(word)
            if known is None:
                if not _LATIN.fullmatch(word):
                    rest.append(word)
                    continue
                # One run of small letters: the model needs no other step.
                tokens = tokenize(word if word.isascii() else word.translate(_BYTE_LETTERS))
                known = b"".join([t.id.to_bytes(4, "little") for t in tokens])
            self.cache[word] = known
        for a, b in chunks(rest):
            self.cache.update(zip(rest[a:b], self._encode_apart(rest[a:b])))

    def _encode_apart(self, words: list[str]) -> list[bytes]:
        """Encode words in one call, and assign the tokens by the characters they come from."""
        coded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(coded.ids, dtype="<i4").tobytes()
        at = np.array(coded.offsets, dtype=np.int64).reshape(-1, 2)[:, 0]
        ends = (4 * np.searchsorted(at, offsets([len(w) + 1 for w in words]))).tolist()
        return [ids[i:j] for i, j in zip(ends, ends[1:])]


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_json: bytes) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def write(docs: DataFrame, tokenizer_path: str, out: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write the files to the new folder ``out``.

    Files and rows are in ascending order of id, null ids first. Null and empty
    texts hold the end id alone. Rows with the same id are ordered by text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_file(tokenizer_path))
    end = np.array([end_id], dtype="<i4").tobytes()

    def compute(texts: list[str]) -> list[pa.Array]:
        coded = _encoder(shared.value).encode(texts)
        sizes = [len(x) // 4 + 1 for x in coded]
        ids = pa.array(np.frombuffer(b"".join(x + end for x in coded), dtype="<i4"))
        return [pa.array(sizes, pa.int32()), pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), ids)]

    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    tokens = map_texts(ordered, [id_col], text_col, "n_tokens int, token_ids array<int>", compute)
    tokens.write.options(**write_options(id_col)).parquet(out)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The files as a DataFrame; select the columns that are needed."""
    return spark.read.parquet(path)


def summary(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """For each document of the files: ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The checksum is over the ids as little-endian 32-bit integers.
    """
    rows = read(spark, path).select(
        id_col, "n_tokens", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"), "token_ids"
    )
    schema = StructType([*rows.schema.fields[:-1], StructField("ids_crc32", LongType())])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(4)
            data = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)).cast("B")
            at = (4 * lists.offsets.to_numpy().astype(np.int64)).tolist()
            sums = [zlib.crc32(data[i:j]) for i, j in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sums, pa.int64())], schema.names)

    checked = rows.mapInArrow(check, schema)
    # Files follow each other by id: one row for each file in this window.
    files = read(spark, path).select(id_col, "n_tokens", F.col("_metadata.file_path").alias("_file"))
    files = files.groupBy("_file").agg(F.min(id_col).alias("_first"), F.sum("n_tokens").alias("_size"))
    before = Window.orderBy(F.col("_first").asc_nulls_first(), "_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("_file", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy("_file").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    placed = checked.withColumn("_inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(files, "_file")
    return placed.select(
        id_col, (F.col("_base") + F.col("_inside")).alias("start"), F.col("n_tokens").cast("bigint").alias("n_tokens"), "ids_crc32"
    )
