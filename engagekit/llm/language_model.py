"""Score whole documents by how likely a language model finds them.

A gated recurrent network (``recurrent``) predicts the frequent words, and that some
other word comes. Which one it is then follows the other words' counts in the training
documents, so every word of the corpus has its own probability.

The network learns from every training document. A first fit on a sample gives all tasks
the same start, from which each goes over its share of the documents; their average is the model.

The most frequent words' counts travel to all tasks. Counts of all other words are
looked up by a join, in which no word can be hot.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm import recurrent
from engagekit.llm.batches import count_words, map_texts, offsets

# Number 0 ends a document and 1 is any word outside the network's vocabulary.
OTHER = 1
# Words whose counts are sent to all tasks.
FREQUENT_WORDS = 1 << 17
# The network starts from a fit on about so many words, from a sample of so many documents.
TRAINING_WORDS, TRAINING_DOCS = 2_000_000, 6000
# Then it goes over all documents, about so many words in a task, and the tasks' networks are averaged.
TASK_WORDS = 4_000_000
# Weights travel to their average in so many pieces.
PIECES = 64
# Word frequencies are told apart by so many steps for each doubling.
_STEPS = 16


class LanguageModel(NamedTuple):
    """``words`` by falling count, all counted words' total and number, and the network's weights."""

    words: list[bytes]
    counts: np.ndarray
    ends: int
    total: int
    distinct: int
    weights: recurrent.Weights

    @property
    def others(self) -> tuple[int, int]:
        """Total and number of the counted words outside the network's vocabulary."""
        known = self.counts[: recurrent.VOCABULARY - 2]
        return self.total - self.ends - int(known.sum()), self.distinct - (self.ends > 0) - len(known)


def tokens(text: str) -> list[bytes]:
    """The words of a text between ASCII white space, with A-Z in lower case."""
    return text.encode().lower().split()


def numbered(texts: Sequence[str], ranks: dict[bytes, int]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Each text's words, and their rank, or the number of ranks if they have none."""
    for text in texts:
        words = tokens(text)
        yield words, np.fromiter(map(ranks.get, words, repeat(len(ranks))), np.int64, len(words))


def _for_network(at: np.ndarray, ranks: dict[bytes, int]) -> np.ndarray:
    """Ranks as the network numbers words, with the document's end."""
    numbers = np.where(at < min(len(ranks), recurrent.VOCABULARY - 2), at + 2, OTHER)
    return np.append(numbers, recurrent.END)


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) over all whole texts."""
    return count_words(docs, text_col, tokens).checkpoint()


def _most_frequent(counts: DataFrame, limit: int) -> list[tuple[bytes, int]]:
    """All words above a frequency that at most ``limit`` words reach, most frequent first."""
    level = F.floor(F.log2("n") * _STEPS)
    sizes = {r["level"]: r["count"] for r in counts.groupBy(level.alias("level")).count().collect()}
    held, least = 0, None
    for step in sorted(sizes, reverse=True):
        held += sizes[step]
        if held > limit:
            break
        least = step
    rows = counts.where(level >= least).collect() if least is not None else []
    return sorted(((bytes(r["word"]), r["n"]) for r in rows), key=lambda r: (-r[1], r[0]))


def train(
    docs: DataFrame, counts: DataFrame, max_words: int = TRAINING_WORDS, max_docs: int = TRAINING_DOCS, id_col: str = "doc_id", text_col: str = "text"
) -> LanguageModel:
    """Fit a model to documents and their ``word_counts``.

    Counts are of all documents, and the network goes over every one of them. It starts from a fit
    in one task on about ``max_docs`` of them, picked by id, and about ``max_words`` words. Without
    documents all words are equally likely.
    """
    found = _most_frequent(counts, FREQUENT_WORDS)
    words, sizes = [w for w, _ in found], np.array([n for _, n in found], np.int64)
    ends = docs.count()
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    model = LanguageModel(words, sizes, ends, totals[0] + ends, totals[1] + (ends > 0), {})
    known = sizes[: recurrent.VOCABULARY - 2]
    start = np.zeros(recurrent.VOCABULARY)
    start[: 2 + len(known)] = [ends, model.others[0], *known]
    ranks = {w: i for i, w in enumerate(words[: recurrent.VOCABULARY - 2])}

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, held = [np.zeros(1, np.int64)], 0  # the lanes start at a document's end
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if held < 2 * max_words:
                    texts += [_for_network(r, ranks) for _, r in numbered([text or ""], ranks)]
                    held += len(texts[-1])
        weights = recurrent.train(texts, start, max_words)
        yield pa.RecordBatch.from_pydict({"name": [*weights], "value": [w.tobytes() for w in weights.values()]})

    draw = F.pmod(F.xxhash64(id_col), F.lit(1 << 30))
    sample = docs.where(draw < int(min(1.0, max_docs / max(1, ends)) * (1 << 30))).select(text_col, draw.alias("_draw"))
    shapes = recurrent.initial(start)
    fitted = sample.repartition(1).sortWithinPartitions("_draw", text_col).mapInArrow(fit, "name string, value binary").collect()
    start_weights = {r["name"]: np.frombuffer(r["value"], np.float32).reshape(shapes[r["name"]].shape) for r in fitted} or shapes
    return model._replace(weights=_refined(docs, start_weights, ranks, model.total, id_col, text_col))


def _refined(docs: DataFrame, weights: recurrent.Weights, ranks: dict[bytes, int], total: int, id_col: str, text_col: str) -> recurrent.Weights:
    """The average of the networks that tasks get from ``weights`` by going over all documents, by their words."""

    def encode(texts: list[str]) -> list[pa.Array]:
        return [pa.array([_for_network(at, ranks).astype(np.uint16).tobytes() for _, at in numbered(texts, ranks)], pa.binary())]

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, texts, held, seen = weights, [], 0, 0
        for batch in batches:
            for numbers in batch.column(0).to_pylist():
                if held > 2 * TASK_WORDS:  # bounds the memory of a task that got more than its share
                    network, texts, held, seen = recurrent.refine(network, texts), [], 0, seen + held
                texts.append(np.frombuffer(numbers, np.uint16))
                held += len(texts[-1])
        if texts:
            network, seen = recurrent.refine(network, texts), seen + held
            pieces = np.array_split(np.concatenate([network[name].ravel() for name in weights]), PIECES)
            columns = {"piece": range(PIECES), "words": [seen] * PIECES, "value": [p.tobytes() for p in pieces]}
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns.values(), (pa.int32(), pa.int64(), pa.binary()))], [*columns])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for piece, words, value in zip(*[column.to_pylist() for column in batch.columns]):
                seen, held = sums.get(piece, (0, 0.0))
                sums[piece] = seen + words, held + words * np.frombuffer(value, np.float32).astype(np.float64)
        means = [(held / seen).astype(np.float32).tobytes() for seen, held in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array([*sums], pa.int32()), pa.array(means, pa.binary())], ["piece", "value"])

    keyed = docs.select(F.xxhash64(id_col, text_col).alias("_draw"), F.col(text_col).alias("_text"))
    encoded = map_texts(keyed, ["_draw"], "_text", "numbers binary", encode)
    dealt = encoded.repartition(max(1, -(-total // TASK_WORDS)), "_draw").sortWithinPartitions("_draw").select("numbers")
    networks = dealt.mapInArrow(refine, "piece int, words bigint, value binary")
    means = networks.repartition("piece").sortWithinPartitions("piece", "words").mapInArrow(average, "piece int, value binary").collect()
    if not means:
        return weights
    flat = np.frombuffer(b"".join(bytes(r["value"]) for r in sorted(means, key=lambda r: r["piece"])), np.float32)
    parts = np.split(flat, np.cumsum([w.size for w in weights.values()])[:-1])
    return {name: part.reshape(w.shape) for (name, w), part in zip(weights.items(), parts)}


def score(docs: DataFrame, model: LanguageModel, counts: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """Each row's log-10 probabilities, beside the ``keep`` columns.

    ``score`` is the model's for the whole text and its end, ``base_score`` that of words drawn by
    their counts alone, with one added to each. ``n_tokens`` includes the end; ``n_known``
    of them occur in the training documents, of which ``counts`` are the counts. Null and empty
    texts hold an end only. Repeated rows stay.
    """
    other_total, other_distinct = model.others
    base_share, other_share = np.log10(model.total + model.distinct + 1), np.log10(other_total + other_distinct + 1)
    # By rank, and 0 for words without one, which are looked up.
    base = np.append(np.log10(model.counts + 1) - base_share, 0)
    other = np.append(np.log10(model.counts + 1) - other_share, 0)
    other[: recurrent.VOCABULARY - 2] = 0
    end = np.log10(model.ends + 1) - base_share
    shared = docs.sparkSession.sparkContext.broadcast((model.words, base, other, model.weights))
    ranks: dict[bytes, int] = {}

    def compute(texts: list[str]) -> list[pa.Array]:
        words, base, other, weights = shared.value
        if not ranks:
            ranks.update(zip(words, range(len(words))))
        likely, known, plain, documents, rare = np.zeros(len(texts)), [], [], [], []
        for i, (found, at) in enumerate(numbered(texts, ranks)):
            documents.append(_for_network(at, ranks))
            missing = np.flatnonzero(at == len(ranks))
            rare.append(Counter([found[j] for j in missing]))
            known.append(len(at) - len(missing) + (model.ends > 0))
            plain.append(base[at].sum() + end)
            likely[i] = other[at].sum()
        likely += recurrent.log_likelihoods(weights, documents) / np.log(10)
        items = pa.StructArray.from_arrays(
            [pa.array([w for r in rare for w in r], pa.binary()), pa.array([n for r in rare for n in r.values()], pa.int64())], ["word", "times"]
        )
        sizes = pa.array([len(d) for d in documents], pa.int64())
        lists = pa.ListArray.from_arrays(pa.array(offsets([len(r) for r in rare]), pa.int32()), items)
        return [sizes, pa.array(known, pa.int64()), pa.array(plain, pa.float64()), pa.array(likely), lists]

    names = [f"_keep{i}" for i in range(len(keep))]
    inner = docs.select(*[F.col(c).alias(n) for c, n in zip(keep, names)], F.col(text_col).alias("_text"))
    new = "n_tokens bigint, n_known bigint, base_score double, score double, rare array<struct<word:binary,times:bigint>>"
    seen = map_texts(inner, names, "_text", new, compute).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    # None of these words is frequent, so no task gets many rows of one word.
    looked_up = seen.select("_row", F.inline("rare")).join(counts, "word", "left")
    weight = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)
    rest = looked_up.groupBy("_row").agg(
        F.sum("times").alias("_times"), F.sum(weight).alias("_weight"), F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("_known")
    )
    more = lambda share: F.coalesce(F.col("_weight") - F.col("_times") * F.lit(float(share)), F.lit(0.0))
    return seen.join(rest, "_row", "left").select(
        *[F.col(n).alias(c) for c, n in zip(keep, names)],
        "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + more(base_share)).alias("base_score"),
        (F.col("score") + more(other_share)).alias("score"),
    )
