"""The network's slopes against differences, its probabilities against their sum, and held-out documents."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from engagekit.llm import jobs, language_model, recurrent
from tests.llm.samples import no_documents, odd_documents


def _weights():
    pick = np.random.default_rng(2)
    weights = recurrent.initial(pick.integers(0, 9, recurrent.VOCABULARY).astype(float))
    return {k: w.astype(np.float64) + pick.normal(0, 0.3, w.shape) for k, w in weights.items()}


def _loss(weights, before, words, h):
    logs = 0.0
    for previous, word in zip(before, words):
        h = recurrent._step(weights, previous, h * (previous != recurrent.END)[:, None])[0]
        logs += recurrent.log_probabilities(weights, h, word).sum()
    return -logs / words.size


def test_slopes_equal_differences():
    pick, weights = np.random.default_rng(4), _weights()
    words = pick.choice([0, 1, 5, 70, 71, 4000], (6, 3))
    before, h = np.vstack([[5, 0, 70], words[:-1]]), pick.normal(0, 1, (3, recurrent.HIDDEN))
    slopes, _ = recurrent.window_slopes(weights, before, words, h)
    for name, w in weights.items():
        for at in np.argsort(-np.abs(slopes[name]), axis=None)[[0, 1, 7]]:
            at, change = np.unravel_index(at, w.shape), 1e-5
            start = w[at]
            w[at] = start + change
            up = _loss(weights, before, words, h)
            w[at] = start - change
            down = _loss(weights, before, words, h)
            w[at] = start
            assert slopes[name][at] == pytest.approx((up - down) / (2 * change), rel=1e-3, abs=1e-8)


def test_probabilities_sum_to_one_and_states_last():
    pick, weights = np.random.default_rng(5), _weights()
    h = pick.normal(0, 1, (1, recurrent.HIDDEN))
    every = np.arange(recurrent.VOCABULARY)
    assert np.exp(recurrent.log_probabilities(weights, h.repeat(len(every), 0), every)).sum() == pytest.approx(1)
    documents = [np.append(pick.integers(1, 4096, n), 0) for n in (0, 3, 5000, 40, 40)]
    found = recurrent.log_likelihoods(weights, documents)
    for words, got in zip(documents, found):
        before = np.append(0, words[:-1])[:, None]
        assert got == pytest.approx(-_loss(weights, before, words[:, None], np.zeros((1, recurrent.HIDDEN))) * len(words), rel=1e-4)


def test_scores_beyond_the_range_of_exponentials():
    weights = {name: w.astype(np.float32) for name, w in _weights().items()}
    weights["class_bias"][3], weights["word_bias"][3, :32], weights["word_bias"][5] = 300, -300, -500
    every = np.arange(recurrent.VOCABULARY)
    found = recurrent.log_probabilities(weights, np.zeros((len(every), recurrent.HIDDEN), np.float32), every)
    assert np.isfinite(found).all() and np.exp(found).sum() == pytest.approx(1, rel=1e-4)


def test_scoring_holds_few_documents_at_a_time():
    weights = recurrent.initial(np.ones(recurrent.VOCABULARY))
    documents = [np.append(np.arange(1, 30), recurrent.END)] * 20_000
    tracemalloc.start()
    found = recurrent.log_likelihoods(weights, documents)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.ptp(found) < 1e-3 and peak < 32 << 20


def test_held_out_documents_are_likelier_than_by_counts(spark, sf001):
    rows = jobs.document_likelihoods(spark, sf001).collect()
    texts = {r["doc_id"]: language_model.tokens(r["text"] or "") for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    counts = Counter()
    for r in rows:
        if not r["held_out"]:
            counts.update([*texts[r["doc_id"]], None])
    total, share = sum(counts.values()), math.log10(sum(counts.values()) + len(counts) + 1)
    for r in rows:
        words = [*texts[r["doc_id"]], None]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10(counts[w] + 1) - share for w in words))
    unseen = [r for r in rows if r["held_out"]]
    assert len(rows) == len(texts) and sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)


def test_the_network_learns_from_documents_outside_the_sample(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TASK_WORDS", 2000)  # several tasks
    docs = spark.createDataFrame([(i, f"left{i % 50} right{i % 50} " * 40) for i in range(100)], "doc_id long, text string")
    counts = language_model.word_counts(docs)
    model = language_model.train(docs, counts, max_docs=0)
    start = np.zeros(recurrent.VOCABULARY)
    start[: 2 + len(model.counts)] = [model.ends, 0, *model.counts]
    untrained = recurrent.initial(start)
    moved = np.abs(model.weights["input"] - untrained["input"]).max(1) > 0
    assert len(model.counts) == 100 and moved[2:102].all() and not moved[102:].any()
    total = lambda m: sum(r["score"] for r in language_model.score(docs, m, counts).collect())
    assert total(model) > total(model._replace(weights=untrained))


def test_odd_documents_and_none(spark):
    docs, none = odd_documents(spark), no_documents(spark)
    counts = language_model.word_counts(docs)
    model = language_model.train(docs, counts)
    found = language_model.score(docs, model, counts, ("doc_id", "score")).collect()
    assert len(found) == docs.count() and all(math.isfinite(r[-1]) and r[-1] < 0 for r in found)
    assert {r["n_tokens"] for r in found if r["doc_id"] in (None, 1, 2, 3)} == {1}
    empty = language_model.word_counts(none)
    untrained = language_model.train(none, empty)
    assert {r["n_known"] for r in language_model.score(docs, untrained, empty).collect()} == {0}
    assert language_model.score(none, model, counts).isEmpty()
