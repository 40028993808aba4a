"""Encoding equals the libraries', whatever the text, and decoding gives it back."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from engagekit.llm import byte_bpe, token_files, token_lengths
from engagekit.llm.jobs import BYTE_BPE, WORD_BPE, tokenizer
from tests.llm.samples import TEXTS, no_documents, odd_documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The letter U+A7DA is newer than Unicode 15.1.
PARTS = ["\ua7da", "\u9414", " ", "  ", "\n", "\t", "'s", "'re", "'", "'ll", "a", "b.", "é", "ß", "1", "23", "!", "日本", "😀", "\x00", "\x1c", "́", "İ,", "Σ", "re"]


def _mixed(n):
    pick = random.Random(5)
    return ["".join(pick.choices(PARTS, k=pick.randrange(30))) for _ in range(n)] + ["ab" * 4000, "=" * 999, " " * 500]


def test_byte_bpe_equals_tiktoken():
    model = byte_bpe.Encoder(byte_bpe.read_file(tokenizer(BYTE_BPE)))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=model.ranks, special_tokens={})
    texts = _mixed(3000)
    for text, ids in zip(texts, model.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert model.decode(ids) == text.encode()
        assert [*model.token_ends(ids)][-1:] == [len(text.encode())][: len(ids)]


def test_word_encoding_equals_the_library():
    path = tokenizer(WORD_BPE)
    library = Tokenizer.from_file(path)
    texts = _mixed(3000)
    coded = token_files.WordEncoder(byte_bpe.read_file(path)).encode(texts)
    for text, ids in zip(texts, coded):
        assert np.frombuffer(ids, "<i4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_words_are_encoded_once_whatever_their_capitals_and_marks():
    path = tokenizer(WORD_BPE)
    library, encoder = Tokenizer.from_file(path), token_files.WordEncoder(byte_bpe.read_file(path))
    texts = ["Été, été! ÉTÉ (été)", "Word\x0bword,\x0cWORD?! word's", "J\u030c j\u030c", "a\xa0b\x85c\u2003d", "<|ENDOFTEXT|> <|endoftext|>", ""]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<i4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert {"été", "word", ",", "!", "?!"} <= {*encoder.cache}
    assert not {"Été,", "Été", "été!", "ÉTÉ", "Word", "word,", "WORD?!", "WORD"} & {*encoder.cache}


def test_documents_survive_encoding_and_decoding(spark):
    docs, path = odd_documents(spark), tokenizer(BYTE_BPE)
    coded = byte_bpe.encode(docs, path, with_offsets=True)
    back = [(r["doc_id"], r["text"]) for r in byte_bpe.decode(coded, path).collect()]
    assert sorted(back, key=str) == sorted([(r["doc_id"], r["text"] or "") for r in docs.collect()], key=str)
    assert byte_bpe.encode(no_documents(spark), path).isEmpty()
    assert byte_bpe.round_trip(no_documents(spark), path).isEmpty()


def test_token_files_hold_all_documents_in_order(spark, warehouse):
    path, out = tokenizer(WORD_BPE), os.path.join(warehouse, "files")
    token_files.write(odd_documents(spark), path, out, end_id=2)
    library = Tokenizer.from_file(path)
    texts = ["", *TEXTS, TEXTS[-1]]
    want, start = [], 0
    for doc_id, text in zip([None, *range(len(TEXTS)), len(TEXTS) - 1], texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<i4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = [tuple(r) for r in token_files.summary(spark, out).collect()]
    assert sorted(got, key=lambda r: r[1]) == want
    token_files.write(no_documents(spark), path, f"{out}-none", end_id=2)
    assert token_files.summary(spark, f"{out}-none").isEmpty()


def test_context_limits_equal_sums_over_documents(spark):
    lengths = [0, 0, 3, 3, 3, 10, 250]
    counts = spark.createDataFrame([(n,) for n in lengths], "n_tokens long")
    histogram = token_lengths.histogram(counts)
    for r in token_lengths.context_limits(histogram).collect():
        limit = r["context_limit"]
        short = [n for n in lengths if n <= limit]
        assert (r["docs_within"], r["tokens_within"]) == (len(short), sum(short))
        assert r["tokens_truncated"] == sum(min(n, limit) for n in lengths)
        assert (r["tokens_total"], r["quantile"]) == (sum(lengths), len(short) / len(lengths))
    got = {r[0]: r[1] for r in token_lengths.truncated_totals(histogram, [1, 5, 1000]).collect()}
    assert got == {limit: sum(min(n, limit) for n in lengths) for limit in (1, 5, 1000)}
    assert token_lengths.context_limits(histogram.limit(0)).isEmpty()
