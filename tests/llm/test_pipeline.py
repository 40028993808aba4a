"""The whole pipeline on odd documents, and the digests that jobs report, against plain Python."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from engagekit.llm import byte_bpe, jobs
from tests.llm.test_tokens import PATTERN

# Columns that no stage uses, named like those that stages make for themselves.
EXTRA = ("_text_key", "_id_key", "_live", "_root", "score", "quality", "simhash", "_column0", "n_tokens", "kept")


def _folder(spark, source, out, docs):
    docs.write.parquet(f"{out}/documents.parquet")
    for table in ("benchmark", "labels"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{out}/{table}.parquet")
    return out


def test_pipeline_with_odd_rows_and_any_column_names(spark, sf001, warehouse):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = [(None, None), (10_001, None), (10_002, ""), (10_003, " \n"), (10_004, "LOUD $$$ " * 40)]
    odd = spark.createDataFrame(odd, "doc_id long, text string")
    plain = docs.unionByName(docs.limit(3)).unionByName(odd, allowMissingColumns=True)
    extra = plain.withColumns({name: F.concat(F.lit(f"{name}:"), F.col("doc_id")) for name in EXTRA})
    folder, kept = _folder(spark, sf001, f"{warehouse}/in", extra), extra
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder).checkpoint()
        assert kept.columns == extra.columns
        assert all(r[name] == (None if r["doc_id"] is None else f"{name}:{r['doc_id']}") for r in kept.collect() for name in EXTRA)
    ids = [r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()]
    assert sorted(ids) == sorted(r["doc_id"] for r in kept.collect())
    assert len(ids) == len(set(ids)) > 0.5 * docs.count() and not {None, 10_001, 10_002, 10_003, 10_004} & set(ids)
    none = _folder(spark, sf001, f"{warehouse}/none", docs.limit(0))
    assert corpus_pipeline.run(spark, none).isEmpty()


def _sha(data):
    return hashlib.sha256(data).hexdigest()


def test_reported_digests_equal_plain_python(spark, sf001):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    ranks = byte_bpe.Encoder(byte_bpe.read_file(jobs.tokenizer(jobs.BYTE_BPE))).ranks
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in jobs.byte_bpe_round_trip(spark, sf001).collect():
        text = texts[row["doc_id"]]
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert tuple(row)[1:4] == (len(ids), _sha(ids.tobytes()), _sha(text.encode()))
    for row in jobs.secret_spans(spark, sf001).collect():
        text = texts[row["doc_id"]]
        assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(assign, text) if len(m[1]) >= 12]
        found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        found = [f for *_, f in sorted(found)]
        assert row["base_sha256"] == _sha(",".join(found).encode()) and set(found) <= set(row["spans"].split(","))
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(found)


def test_fingerprints_are_sixteen_digits(spark, sf001):
    assert all(re.fullmatch("[0-9a-f]{16}", r["fingerprint"]) for r in jobs.near_duplicate_groups(spark, sf001).collect())
