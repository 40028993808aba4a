"""Prepare a corpus for training: from raw documents to token ids.

Low-quality texts go, one document of each near-duplicate group stays, documents that
hold benchmark items go, live-looking secrets are cut out, and what is left is encoded.
``run`` applies the stages one after another. Each stage's result is written below the
shared folder that ``spark.checkpoint.dir`` names and read again by the next, so
a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.config import fresh_dir
from engagekit.llm import byte_bpe, decontaminate, jobs, near_duplicates, quality, secret_scan

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on them, accepts."""
    return quality.keep_good(docs, quality.train(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.keep_one(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the folder's benchmark table."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def documents_without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with live-looking secrets replaced by their kind."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with its language and source; ``byte_bpe.decode`` turns them back."""
    coded = byte_bpe.encode(docs, jobs.tokenizer(jobs.BYTE_BPE), ("doc_id", "lang", "source"))
    return coded.withColumn("n_tokens", F.size("token_ids"))


STAGES: list[tuple[str, Stage]] = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("secrets", documents_without_secrets),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, and return what the last one wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
