"""Text quality from weak labels: overlapping heuristics, combined by expectation-maximisation.

Simple labellers each call a text good or bad, or abstain. How often each is right
is not known; expectation-maximisation estimates it from how they agree (Dawid and
Skene, 1979), as in data programming. The model sees only the counts of vote
patterns, of which there are at most 3^6, so it uses every document. The resulting
probabilities are the targets of a hashed linear scorer, which looks at the
texture of the writing and then scores every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.batches import chunks, code_points, map_texts, offsets
from engagekit.llm.linear import fit_logistic, sigmoid

BAD, GOOD, ABSTAIN = range(3)
# Labeller: a measure, and the limits at which it votes. Between them it abstains.
# The side of the second limit is good.
LABELLERS = (
    ("symbols", 0.10, 0.06),  # share of visible characters that are neither letters nor digits
    ("capitals", 0.40, 0.15),  # share of letters that are capitals
    ("lone_symbols", 0.20, 0.05),  # symbols between spaces, for each word
    ("symbol_runs", 0.20, 0.05),  # repeats of the symbol before, for each word
    ("echoes", 0.15, 0.03),  # share of words that repeat the word before
    ("variety", 0.15, 0.30),  # different words, for each word, of texts of 20 words or more
)
# Added to the divisors, so that a few characters do not condemn a short text.
_SPARE_CHARS, _SPARE_WORDS = 100, 5
MAX_TRAINING_ROWS = 10_000
GRAM, BITS = 4, 14
# Hashed features of the measures follow those of the texture.
_LEVELS = 16
_COLUMNS = (1 << BITS) + len(LABELLERS) * _LEVELS
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Scorer:
    weights: np.ndarray
    bias: float


def _folded(cps: np.ndarray) -> tuple[np.ndarray, ...]:
    """Characters with letters, digits and white space each folded into one; and masks of them."""
    table = _case_table()
    kind = table[np.minimum(cps, len(table) - 1)]
    space, upper, lower, digit = kind == 1, kind == 2, kind == 3, kind == 4
    return np.where(kind > 0, kind, cps), space, upper, lower, digit


VARIETY_WORDS = 1000
_tables: list[np.ndarray] = []


def _case_table() -> np.ndarray:
    """1 white space, 2 capital, 3 other letter, 4 digit, 0 anything else; the last entry is for all letters beyond."""
    if not _tables:
        chars = map(chr, range(0x3000))
        kinds = (1 if c.isspace() else 2 if c.isupper() else 3 if c.isalpha() else 4 if c.isdigit() else 0 for c in chars)
        _tables.append(np.append(np.fromiter(kinds, np.uint8, 0x3000), np.uint8(3)))
    return _tables[0]


def _variety(words: list[str]) -> float:
    """The share of different words in blocks of fixed length, as it falls with length in any text."""
    blocks = range(0, len(words), VARIETY_WORDS)
    return sum(len(set(words[a : a + VARIETY_WORDS])) for a in blocks) / len(words)


def measure(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, measure) values; the hashed texture of all texts, end to end; where each text starts in it."""
    joined = "".join(f"{t} " for t in texts)
    starts = offsets([len(t) + 1 for t in texts])
    folded, space, upper, lower, digit = _folded(code_points(joined))
    symbol = ~(space | upper | lower | digit)
    lone = symbol.copy()
    lone[1:] &= space[:-1]
    lone[:-1] &= space[1:]
    run = symbol.copy()
    run[1:] &= folded[1:] == folded[:-1]

    def total(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, starts[:-1], dtype=np.int64) if len(texts) else np.zeros(0, np.int64)

    visible = total(~space) + _SPARE_CHARS
    letters = total(upper | lower) + _SPARE_CHARS
    words = [t.split() for t in texts]
    n = np.array([len(w) for w in words]) + _SPARE_WORDS
    echoes = np.array([sum(map(eq, w, w[1:])) for w in words])
    variety = np.array([_variety(w) if len(w) >= 20 else 1.0 for w in words])
    measures = (total(symbol) / visible, total(upper) / letters, total(lone) / n, total(run) / n, echoes / n, variety)
    h = folded.astype(np.uint32)
    texture = h
    for _ in range(GRAM - 1):
        texture = texture[:-1] * np.uint32(0x01000193) + h[len(h) - len(texture) + 1 :]
    texture = ((texture ^ texture >> np.uint32(15)) * _MULTIPLIER >> np.uint32(32 - BITS)).astype(np.int64)
    return np.stack(measures, 1), texture, starts


def votes(measures: np.ndarray) -> np.ndarray:
    """One vote of each labeller on each text."""
    bad, good = np.array([x[1:] for x in LABELLERS]).T
    rising = bad > good
    is_bad = np.where(rising, measures >= bad, measures <= bad)
    is_good = np.where(rising, measures <= good, measures >= good)
    return np.where(is_bad, BAD, np.where(is_good, GOOD, ABSTAIN))


def estimate(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """The probability that a text is good, for each vote pattern seen ``counts`` times.

    Expectation-maximisation over the labellers' vote rates on good and on bad
    texts, from the start that a text with any bad vote is bad.
    """
    good = np.where((patterns == BAD).any(1), 0.1, 0.9)
    for _ in range(steps):
        both = np.stack([1 - good, good]) * counts
        score = np.log(both.sum(1) + 1)[:, None] + np.zeros((2, len(patterns)))
        for j in range(patterns.shape[1]):
            rates = np.stack([np.bincount(patterns[:, j], b, 3) for b in both]) + 0.5
            score += np.log(rates / rates.sum(1, keepdims=True))[:, patterns[:, j]]
        good = sigmoid(score[1] - score[0])
    return good


def _features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Votes, and (text, column, value) entries of the hashed features."""
    measures, texture, starts = measure(texts)
    doc = np.repeat(np.arange(len(texts)), np.maximum(0, np.diff(starts) - GRAM + 1))
    inside = np.concatenate([np.arange(a, b - GRAM + 1) for a, b in zip(starts[:-1], starts[1:])])
    seen, count = np.unique(doc << BITS | texture[inside.astype(np.int64)], return_counts=True)
    grams = np.maximum(1, np.diff(starts) - GRAM + 1)
    row = seen >> BITS
    levels = _levels(measures)
    return (
        votes(measures),
        np.concatenate([row, np.repeat(np.arange(len(texts)), len(LABELLERS))]),
        np.concatenate([seen & (1 << BITS) - 1, levels.ravel()]),
        np.concatenate([4 * count / grams[row], np.ones(levels.size)]),
    )


def _levels(measures: np.ndarray) -> np.ndarray:
    """The column of each measure's level; shares have even levels, larger values share the last."""
    level = np.minimum(measures * (_LEVELS - 1), _LEVELS - 1).astype(np.int64)
    return (1 << BITS) + np.arange(len(LABELLERS)) * _LEVELS + level


def train(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS, text_col: str = "text") -> Scorer:
    """Estimate the labellers on all texts, and fit the scorer on a sample of about ``max_rows``."""

    def pattern(texts: list[str]) -> list[pa.Array]:
        found = [votes(measure(texts[a:b])[0]) for a, b in chunks(texts)]
        code = np.concatenate(found) @ 3 ** np.arange(len(LABELLERS)) if found else []
        return [pa.array(code, pa.int32())]

    # At most 3^6 rows, however many texts.
    seen = map_texts(docs, (), text_col, "pattern int", pattern).groupBy("pattern").count().collect()
    codes = np.array([r["pattern"] for r in seen], dtype=np.int64)
    counts = np.array([r["count"] for r in seen], dtype=np.float64)
    if not len(codes):
        return Scorer(np.zeros(_COLUMNS), 0.0)
    good = dict(zip(codes.tolist(), estimate(codes[:, None] // 3 ** np.arange(len(LABELLERS)) % 3, counts)))

    def featurise(texts: list[str]) -> list[pa.Array]:
        codes, sizes, columns, values = [], [], [], []
        for a, b in chunks(texts):
            vote, row, column, value = _features(texts[a:b])
            order = np.argsort(row, kind="stable")
            codes.append(vote @ 3 ** np.arange(len(LABELLERS)))
            sizes.append(np.bincount(row, minlength=b - a))
            columns.append(column[order])
            values.append(value[order])
        if not codes:
            return [pa.array([], pa.int32()), pa.array([], pa.list_(pa.int32())), pa.array([], pa.list_(pa.float32()))]
        at = pa.array(offsets(np.concatenate(sizes)), pa.int32())
        return [
            pa.array(np.concatenate(codes), pa.int32()),
            pa.ListArray.from_arrays(at, pa.array(np.concatenate(columns), pa.int32())),
            pa.ListArray.from_arrays(at, pa.array(np.concatenate(values), pa.float32())),
        ]

    some = docs.sample(min(1.0, max_rows / counts.sum()), seed=1)
    schema = "pattern int, columns array<int>, values array<float>"
    sample = map_texts(some, (), text_col, schema, featurise).toArrow()
    columns = sample["columns"].combine_chunks()
    row = np.repeat(np.arange(len(columns)), columns.value_lengths().to_numpy())
    target = np.array([good.get(p, 0.5) for p in sample["pattern"].to_pylist()])
    values = sample["values"].combine_chunks().flatten().to_numpy()
    return Scorer(*fit_logistic(row, columns.flatten().to_numpy(), values, target, _COLUMNS))


def score(docs: DataFrame, scorer: Scorer, keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """``quality``, from 0 to 1 for good, of every whole text, beside the ``keep`` columns.

    A text without any word, null included, has quality 0. Repeated rows stay.
    """

    def compute(texts: list[str]) -> list[pa.Array]:
        out = [np.zeros(0)]
        for a, b in chunks(texts):
            measures, texture, starts = measure(texts[a:b])
            # Texture weights summed over each text's own n-grams.
            sums = np.concatenate([[0.0], np.cumsum(scorer.weights[texture])])
            last = np.maximum(starts[:-1], starts[1:] - GRAM + 1)
            grams = np.maximum(1, last - starts[:-1])
            total = 4 * (sums[np.minimum(last, len(texture))] - sums[np.minimum(starts[:-1], len(texture))]) / grams
            total += scorer.weights[_levels(measures)].sum(1) + scorer.bias
            words = np.array([not t.isspace() and t != "" for t in texts[a:b]])
            out.append(np.where(words, sigmoid(total), 0.0))
        return [pa.array(np.concatenate(out), pa.float64())]

    return map_texts(docs, keep, text_col, "quality double", compute)


def keep_good(docs: DataFrame, scorer: Scorer, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text has a quality of ``threshold`` or more, unchanged."""
    names = [f"_c{i}" for i in range(len(docs.columns))]  # no clash with the score's name
    scored = score(docs.toDF(*names), scorer, names, names[docs.columns.index(text_col)])
    return scored.where(F.col("quality") >= threshold).drop("quality").toDF(*docs.columns)
