"""The operators applied to the tables of a folder.

Every job takes ``(spark, folder)``, reads whole tables named ``<table>.parquet``
there, and returns a DataFrame. Paths of tokenizer files are under ``tokenizers``,
by default the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.config import fresh_dir
from engagekit.llm import (
    byte_bpe,
    decontaminate,
    filter_audit,
    language_model,
    near_duplicates,
    personal_data,
    quality,
    secret_scan,
    token_files,
    token_lengths,
    toxicity,
    vector_search,
)
from engagekit.llm.spans import written

BYTE_BPE, WORD_BPE = "byte_bpe_50k.tiktoken", "word_bpe_49k.json"
# One in so many documents is held out of training, to measure accuracy on.
HELD_OUT_ONE_IN = 5
# Ends each document in the token files.
END_ID = 2
# The language model learns from documents whose checksum leaves another remainder than this.
MODEL_FOLDS, MODEL_HELD_OUT = 7, 2
QUERY_ONE_IN, NEIGHBOURS = 50, 5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a classifier that never saw the labels of held-out ones."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_ONE_IN == 0
    model = toxicity.train(docs, labels.where(~held_out))
    scored = toxicity.score(docs, model)
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts, and digests of the token ids and of what they decode to, for every document."""
    return byte_bpe.round_trip(_table(spark, folder, "documents"), tokenizer(BYTE_BPE, tokenizers))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers in every document, and the terms that disclose them."""
    found = personal_data.scan(_table(spark, folder, "documents"))
    kinds = personal_data.KINDS
    return found.select(
        "doc_id",
        *[_count("base", kind) for kind in kinds],
        F.sha2(written(F.col("base"), kinds), 256).alias("base_sha256"),
        written(F.concat("base", "terms"), [*kinds, personal_data.TERM]).alias("spans"),
    )


def _count(spans: str, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of every document."""
    found = near_duplicates.groups(_table(spark, folder, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint")
    return found.select("doc_id", fingerprint, "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, and whether it is good enough to keep."""
    docs = _table(spark, folder, "documents")
    return quality.score(docs, quality.train(docs)).withColumn("accepted", F.col("quality") >= 0.5)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    return decontaminate.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The best matches, by integer inner product, for one vector in ``QUERY_ONE_IN``."""
    is_query = F.col("vec_id") % QUERY_ONE_IN == 0
    return vector_search.top_k(_table(spark, folder, "embeddings"), is_query, NEIGHBOURS)


def tokens_by_context_limit(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """What each context limit keeps of the documents' tokens."""
    counts = byte_bpe.token_counts(_table(spark, folder, "documents"), tokenizer(BYTE_BPE, tokenizers))
    return token_lengths.context_limits(token_lengths.histogram(counts))


def token_file_summary(spark: SparkSession, folder: str, tokenizers: str | None = None, out: str | None = None) -> DataFrame:
    """Write the documents' token files, to a new folder if none is given, and summarise what they hold."""
    out = out or fresh_dir(spark, "token-files")
    token_files.write(_table(spark, folder, "documents"), tokenizer(WORD_BPE, tokenizers), out, END_ID)
    return token_files.summary(spark, out)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with the number of those that look live."""
    found = secret_scan.scan(_table(spark, folder, "documents"))
    kinds = secret_scan.KINDS
    return found.select(
        "doc_id",
        *[_count("base", kind) for kind in kinds],
        F.sha2(written(F.col("base"), kinds), 256).alias("base_sha256"),
        written(F.concat("base", "extra"), [*kinds, secret_scan.OPAQUE]).alias("spans"),
        F.size(F.filter(F.concat("base", "extra"), lambda s: s["live"])).cast("bigint").alias("n_live"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from each language's documents, in every order they may run in."""
    judged = filter_audit.judge(_table(spark, folder, "documents"))
    return filter_audit.audit(filter_audit.patterns(judged, _table(spark, folder, "labels")))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log-10 probability of every document, by a language model that never saw the held-out ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % MODEL_FOLDS == MODEL_HELD_OUT, F.lit(False))
    training = docs.where(~held_out)
    counts = language_model.word_counts(training)
    model = language_model.train(training, counts)
    return language_model.score(docs, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("bigint").alias("train_tokens"), "base_score", "score"
    )
