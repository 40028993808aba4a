"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

After Wang and Manning, "Baselines and Bigrams" (ACL 2012): a feature says whether
an n-gram occurs in a text, its value is the log ratio of its rates in toxic and
other texts, and a logistic regression weighs the scaled features. N-grams are
hashed, and only those whose ratio is best supported by the labelled texts have a
weight, so scoring a text costs a few array operations per character.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.batches import chunks, code_points, map_texts, offsets
from engagekit.llm.linear import fit_logistic, sigmoid

LENGTHS = (4, 5, 6, 7)
BITS = 20
# The labelled rows that the classifier is fitted on, at most.
MAX_TRAINING_ROWS = 20_000
# N-grams with a weight.
FEATURES = 8192
_TASKS = 8


@dataclass(frozen=True)
class Model:
    buckets: np.ndarray  # hashed n-grams, ascending
    weights: np.ndarray
    bias: float


def _grams(texts: Sequence[str]) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Where each text starts, and for each length the bucket of the n-gram at every character.

    Texts are in lower case between two spaces, with any white space as a plain
    space. N-grams that reach into the next text are for the caller to drop.
    """
    folded = [f" {t.lower()} " for t in texts]
    cps = code_points("".join(folded)).copy()
    cps[cps < 33] = 32
    out, h = [], cps.copy()
    for n in range(2, max(LENGTHS) + 1):
        h = h[:-1] * np.uint32(0x01000193) + cps[n - 1 :]
        if n in LENGTHS:
            out.append((n, ((h ^ h >> np.uint32(15)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)))
    return offsets([len(t) for t in folded]), out


def _count(texts: Sequence[str], toxic: Sequence[int], counts: np.ndarray) -> None:
    """Add to ``counts[label, bucket]`` the texts that have each n-gram."""
    last = np.zeros(1 << BITS, dtype=np.int64)
    for text, label in zip(texts, toxic):
        start, grams = _grams([text])
        found = np.concatenate([b for _, b in grams])
        order = np.arange(len(found))
        last[found] = order
        counts[label, found[last[found] == order]] += 1


def _active(texts: Sequence[str], buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) for each different weighted n-gram of each text."""
    wanted = np.zeros(1 << BITS, dtype=bool)
    wanted[buckets] = True
    pairs = [np.zeros(0, dtype=np.int64)]
    for a, b in chunks(texts):
        starts, grams = _grams(texts[a:b])
        for n, found in grams:
            at = np.flatnonzero(wanted[found])
            doc = np.searchsorted(starts, at, "right") - 1
            inside = at + n <= starts[doc + 1]
            pairs.append((doc[inside] + a) << BITS | found[at[inside]].astype(np.int64))
    pairs = np.unique(np.concatenate(pairs))
    return pairs >> BITS, np.searchsorted(buckets, pairs & (1 << BITS) - 1)


def labelled_texts(docs: DataFrame, labels: DataFrame, target: str, max_rows: int, id_col: str, text_col: str) -> DataFrame:
    """Texts with their label, for a sample of ``max_rows`` labelled rows that depends on their ids only.

    A document labelled more than once counts as 1 if any of its labels is 1;
    labels without an id or a value are left out.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(target).isNotNull())
    known = known.groupBy(id_col).agg(F.max(target).alias("_label"))
    draw = F.pmod(F.xxhash64(id_col), F.lit(1 << 30))
    share = min(1.0, max_rows / max(1, known.count()))
    # Ordering about max_rows rows; at most max_rows are broadcast.
    picked = known.where(draw < int(share * (1 << 30))).orderBy(draw, id_col).limit(max_rows)
    texts = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("_text"))
    return texts.join(F.broadcast(picked), id_col).select("_text", F.col("_label").cast("int").alias("_label"))


def train(
    docs: DataFrame,
    labels: DataFrame,
    target: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Model:
    """Fit the classifier on the labelled texts, on a sample of ``max_rows`` where there are more.

    Without labelled texts, or with one class only, the model has no features and
    scores every text by the share of toxic labels.
    """
    texts = labelled_texts(docs, labels, target, max_rows, id_col, text_col).repartition(_TASKS).checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros((2, 1 << BITS), dtype=np.int32), np.zeros(2, dtype=np.int64)
        for batch in batches:
            toxic = batch.column(1).to_pylist()
            _count(batch.column(0).to_pylist(), toxic, counts)
            rows += np.bincount(toxic, minlength=2)
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()]), pa.array([rows.tobytes()])], ["c", "n"])

    # A fixed number of tasks, each returning one array of a fixed size.
    parts = texts.mapInArrow(count, "c binary, n binary").collect()
    rows = sum((np.frombuffer(p["n"], np.int64) for p in parts), np.zeros(2, np.int64))
    counts = np.zeros((2, 1 << BITS))
    for p in parts:
        counts += np.frombuffer(p["c"], np.int32).reshape(2, -1)
    if not rows.all():
        return Model(np.zeros(0, np.int64), np.zeros(0), float(np.log((rows[1] + 0.5) / (rows[0] + 0.5))))
    # Smoothed in proportion to the classes, so that an unseen n-gram has ratio 0.
    prior = rows / rows.sum()
    smooth = counts + prior[:, None]
    ratio = np.log(smooth[1] / prior[1]) - np.log(smooth[0] / prior[0])
    support = np.abs(ratio) / np.sqrt((1 / smooth).sum(0))
    buckets = np.sort(np.argsort(-support, kind="stable")[: min(FEATURES, np.count_nonzero(support))])

    def activate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, feature = _active(batch.column(0).to_pylist(), buckets)
            starts = pa.array(np.searchsorted(doc, np.arange(batch.num_rows + 1)), pa.int32())
            found = pa.ListArray.from_arrays(starts, pa.array(feature, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(1), found], ["label", "features"])

    sample = texts.mapInArrow(activate, "label int, features array<int>").toArrow()
    features = sample["features"].combine_chunks()
    row = np.repeat(np.arange(len(features)), features.value_lengths().to_numpy())
    column = features.flatten().to_numpy()
    scale = ratio[buckets]
    target = sample["label"].to_numpy().astype(float)
    weights, bias = fit_logistic(row, column, scale[column], target, len(buckets))
    return Model(buckets, weights * scale, bias)


def score(docs: DataFrame, model: Model, keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """``score``, from 0 to 1 for toxic, of every whole text, beside the ``keep`` columns.

    Null and empty texts get the model's base rate; repeated rows stay.
    """

    def compute(texts: list[str]) -> list[pa.Array]:
        doc, feature = _active(texts, model.buckets)
        total = np.bincount(doc, model.weights[feature], len(texts)) + model.bias
        return [pa.array(sigmoid(total), pa.float64())]

    return map_texts(docs, keep, text_col, "score double", compute)
