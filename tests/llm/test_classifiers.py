"""Held-out accuracy of the classifiers, and what they make of odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from engagekit.llm import jobs, quality, toxicity
from tests.llm.samples import no_documents, odd_documents


def test_toxic_texts_are_found_among_held_out_ones(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    scored = jobs.toxic_documents(spark, sf01).join(labels, "doc_id").where("held_out").collect()
    toxic = [r["predicted"] for r in scored if r["toxic"]]
    other = [r["predicted"] for r in scored if not r["toxic"]]
    assert sum(toxic) >= 0.6 * len(toxic) and sum(other) <= 0.03 * len(other)


def test_toxicity_of_odd_rows_and_without_labels(spark):
    docs = odd_documents(spark)
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    model = toxicity.train(docs, labels)
    scores = [r["score"] for r in toxicity.score(docs, model).collect()]
    assert len(scores) == docs.count() and set(scores) == {0.5}
    mixed = labels.withColumn("toxic", (F.col("doc_id") % 2).cast("int"))
    scores = toxicity.score(docs, toxicity.train(docs, mixed)).collect()
    assert all(0 <= r["score"] <= 1 for r in scores)
    assert toxicity.score(no_documents(spark), toxicity.train(no_documents(spark), labels.limit(0))).isEmpty()


def test_quality_agrees_with_labels_it_never_saw(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").withColumnRenamed("quality", "good")
    scored = jobs.document_quality(spark, sf01).join(labels, "doc_id").collect()
    assert sum(r["accepted"] == bool(r["good"]) for r in scored) >= 0.98 * len(scored)


def test_quality_of_odd_rows(spark, sf01):
    scorer = quality.train(spark.read.parquet(f"{sf01}/documents.parquet"))
    docs = odd_documents(spark)
    found = {r["doc_id"]: r["quality"] for r in quality.score(docs, scorer).collect()}
    assert found[None] == found[1] == found[2] == found[3] == 0 and found[0] > 0.5
    kept = quality.keep_good(docs, scorer)
    assert kept.columns == docs.columns and 0 in {r["doc_id"] for r in kept.collect()}
    assert quality.score(no_documents(spark), quality.train(no_documents(spark))).isEmpty()


def test_long_clean_texts_are_as_good_as_short_ones(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    good = docs.join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").where("quality = 1 AND lang = 'en'").orderBy("doc_id").collect()
    words = " ".join(r["text"] for r in good).split()
    texts = [" ".join((words * (n // len(words) + 1))[:n]) for n in (1000, 1_000_000)]
    short, long = (r["quality"] for r in quality.score(odd_documents(spark, texts), quality.train(docs)).where("doc_id IS NOT NULL").orderBy("doc_id").limit(2).collect())
    assert short > 0.9 and long > short - 0.05
