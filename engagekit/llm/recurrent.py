"""A gated recurrent network over words, in numpy: training by truncated backpropagation, and scoring.

The probability of a word is factored into that of its class and that of the word in its
class, so a step costs two small softmaxes instead of one over the vocabulary.
Words are numbered by falling frequency, and a class is a run of ``CLASS_SIZE`` numbers.
Number 0 ends a document, and stands before its first word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from engagekit.llm.batches import offsets

HIDDEN = 32
CLASSES, CLASS_SIZE = 64, 64
VOCABULARY = CLASSES * CLASS_SIZE
END = 0
# Texts are trained side by side in so many lanes, a window of so many words at a time.
LANES, WINDOW = 128, 16
RATE = 0.01
# A trained network goes over further texts in more lanes, by smaller steps.
MORE_LANES, FINE_RATE = 512, 0.01
# While scoring, the states of about so many words are kept before their probabilities are worked out.
SCORED_WORDS = 1 << 16
# So many documents advance side by side while scoring: their states stay in the processor's cache.
SCORED_LANES = 512
# Weights that are changed together, for the same reason.
CHANGED = 1 << 14
# Rows whose scores are worked out together. Products of up to a million multiplications take half the time for each.
BLOCK = 480
# Exponentials of scores up to this size, and their sums, are ordinary numbers.
SAFE = 60
# The gates' places in a word's input weights: keep, reset and candidate.
_GATES = np.arange(3, dtype=np.uint16)[:, None]
# Products with ones add up rows and columns faster than sums do.
_ONES = np.ones(BLOCK, np.float32)

Weights = dict[str, np.ndarray]


def initial(counts: np.ndarray, seed: int = 1) -> Weights:
    """Weights that give each word its share of ``counts``, whatever came before it."""
    draw = np.random.default_rng(seed)
    smooth = (counts + 0.1).reshape(CLASSES, CLASS_SIZE)
    shapes = {"input": (VOCABULARY, 3 * HIDDEN), "state": (HIDDEN, 3 * HIDDEN), "class": (HIDDEN, CLASSES), "word": (CLASSES, HIDDEN, CLASS_SIZE)}
    weights = {name: draw.normal(0, 0.1, shape) for name, shape in shapes.items()}
    weights |= {"class_bias": np.log(smooth.sum(1)), "word_bias": np.log(smooth)}
    return {name: w.astype(np.float32) for name, w in weights.items()}


def _step(weights: Weights, words: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state, and what the way back needs: gates, candidate and the state's part in it.

    Each gate has an array of its own, so that work on it goes through memory in order.
    """
    x = weights["input"].reshape(-1, HIDDEN).take(words * 3 + _GATES, 0)
    part = h @ _by_gate(weights["state"])
    gates, candidate = x[:2], x[2]
    gates += part[:2]
    gates *= 0.5  # the logistic function of x is (tanh(x / 2) + 1) / 2
    np.tanh(gates, out=gates)
    gates += 1
    gates *= 0.5
    candidate += gates[1] * part[2]
    np.tanh(candidate, out=candidate)
    after = h - candidate
    after *= gates[0]
    after += candidate
    return after, *x, part[2]


def _by_gate(state: np.ndarray) -> np.ndarray:
    """A view of the state's weights as one matrix for each gate."""
    return state.reshape(HIDDEN, 3, HIDDEN).transpose(1, 0, 2)


def _by_class(words: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order of the words by class, and each class that occurs with its part of that order."""
    classes = (words // CLASS_SIZE).astype(np.uint8)  # few bits sort fast
    order = np.argsort(classes, kind="stable")
    ends = np.searchsorted(classes[order], np.arange(CLASSES + 1))
    return order, [(c, slice(a, b)) for c in np.flatnonzero(np.diff(ends)) for a, b in _blocks(ends[c], ends[c + 1])]


def _blocks(start: int, end: int) -> Iterator[tuple[int, int]]:
    """Parts of a range of rows whose scores stay in the processor's cache."""
    return ((a, min(end, a + BLOCK)) for a in range(start, end, BLOCK))


def _scores(states: np.ndarray, weight: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Each row's scores, shifted where their exponentials could leave the range of numbers."""
    scores = states @ weight
    scores += bias
    if not -SAFE < scores.min() <= scores.max() < SAFE:
        scores -= scores.max(1, keepdims=True)
    return scores


def _log_softmax(scores: np.ndarray, hit: np.ndarray) -> np.ndarray:
    """The logarithm of each row's probability of its ``hit``; the scores are used up."""
    found = scores[np.arange(len(hit)), hit]
    np.exp(scores, out=scores)
    return found - np.log(scores @ _ONES[:CLASS_SIZE])


def log_probabilities(weights: Weights, states: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The natural logarithm of each word's probability after its state."""
    order, parts = _by_class(words)
    states, words = states.take(order, 0), words[order]
    classes, places, logs = words // CLASS_SIZE, words % CLASS_SIZE, np.empty(len(words), states.dtype)
    for a, b in _blocks(0, len(words)):
        logs[a:b] = _log_softmax(_scores(states[a:b], weights["class"], weights["class_bias"]), classes[a:b])
    for c, at in parts:
        logs[at] += _log_softmax(_scores(states[at], weights["word"][c], weights["word_bias"][c]), places[at])
    found = np.empty_like(logs)
    found[order] = logs
    return found


def _softmax_slopes(weights: Weights, states: np.ndarray, words: np.ndarray, slopes: Weights) -> np.ndarray:
    """Slopes of the mean loss by the output weights, into ``slopes``, and by the states."""
    n = len(words)
    order, parts = _by_class(words)
    states, words = states.take(order, 0), words[order]
    classes, places, in_order = words // CLASS_SIZE, words % CLASS_SIZE, np.zeros_like(states)

    def add(name: str, part: int | tuple[()], at: slice, hit: np.ndarray) -> None:
        weight, held = weights[name][part], states[at]
        error = _scores(held, weight, weights[f"{name}_bias"][part])
        np.exp(error, out=error)
        error *= (1 / (n * (error @ _ONES[:CLASS_SIZE])))[:, None]
        error.reshape(-1)[np.arange(0, error.size, error.shape[1]) + hit] -= 1 / n
        slopes[name][part] += held.T @ error
        slopes[f"{name}_bias"][part] += _ONES[: len(hit)] @ error
        in_order[at] += error @ np.ascontiguousarray(weight.T)

    for name in ("class", "class_bias", "word", "word_bias"):
        slopes[name] = np.zeros_like(weights[name])
    for a, b in _blocks(0, n):
        add("class", (), slice(a, b), classes[a:b])
    for c, at in parts:
        add("word", c, at, places[at])
    by_state = np.empty_like(states)
    by_state[order] = in_order
    return by_state


def window_slopes(weights: Weights, before: np.ndarray, words: np.ndarray, h: np.ndarray) -> tuple[Weights, np.ndarray]:
    """Slopes of the mean loss over one window, and the lanes' states after it.

    ``before`` and ``words`` (step, lane) hold the word before each word, and the word itself.
    The states ``h`` at the window's start are taken as given, which truncates the
    way back. A lane forgets its state where a document ends.
    """
    steps, states = [], []
    for previous in before:
        held = (previous != END)[:, None].astype(np.float32)
        h = h * held
        after, *inner = _step(weights, previous, h)
        steps.append((held, h, *inner))
        states.append(after)
        h = after
    slopes: Weights = {"state": np.zeros_like(weights["state"])}
    by_state = _softmax_slopes(weights, np.concatenate(states), words.ravel(), slopes).reshape(*words.shape, HIDDEN)
    later = np.zeros_like(h)
    back = np.ascontiguousarray(_by_gate(weights["state"]).transpose(0, 2, 1))
    # By both gates, the state's part in the candidate, and the candidate.
    inner_slopes = np.empty((4, *words.shape, HIDDEN), h.dtype)
    for t in range(len(steps) - 1, -1, -1):
        held, start, keep, reset, candidate, part = steps[t]
        by_part, by_candidate = inner_slopes[:3, t], inner_slopes[3, t]
        by_after = by_state[t]
        by_after += later
        passed = by_after * keep
        np.subtract(by_after, passed, out=by_candidate)
        by_candidate *= 1 - candidate * candidate
        np.multiply(by_candidate, reset, out=by_part[2])
        np.multiply(passed, (start - candidate) * (1 - keep), out=by_part[0])
        np.multiply(by_part[2], part * (1 - reset), out=by_part[1])
        _by_gate(slopes["state"])[:] += start.T @ by_part
        later = passed
        for gate in by_part @ back:
            later += gate
        later *= held
    order = np.argsort(before, axis=None, kind="stable")
    seen, first = np.unique(before.ravel()[order], return_index=True)
    slopes["input"] = np.zeros_like(weights["input"])
    for gate, part in enumerate((0, 1, 3)):
        slope = inner_slopes[part].reshape(-1, HIDDEN)
        # Two neighbours are added at once, as the parts of a complex number.
        pairs = slope.take(order, 0).view(np.result_type(slope, np.complex64))
        slopes["input"][seen, gate * HIDDEN : (gate + 1) * HIDDEN] = np.add.reduceat(pairs, first).view(slope.dtype)
    return slopes, h


def train(documents: Sequence[np.ndarray], counts: np.ndarray, max_words: int, seed: int = 1) -> Weights:
    """Fit the network to documents, each ending with ``END``, by steps over about ``max_words`` words.

    Fewer words are gone over repeatedly, at most ten times. Without words the weights are the initial ones.
    """
    weights = initial(counts, seed)
    text = np.concatenate([np.zeros(0, np.int64), *documents])
    length = (len(text) - 1) // LANES  # of a lane
    if length < WINDOW:
        return weights
    total = min(10 * (length // WINDOW), max(1, max_words // (LANES * WINDOW)))
    return _descend(weights, text, LANES, total, RATE)


def refine(weights: Weights, documents: Sequence[np.ndarray]) -> Weights:
    """A trained network after one pass over further documents, each ending with ``END``.

    Every word is gone over. What is missing from the last window is filled up from the start.
    """
    text = np.concatenate([np.zeros(1, np.uint16), *documents])
    steps = -(-(len(text) - 1) // (MORE_LANES * WINDOW))
    return _descend(weights, np.resize(text, MORE_LANES * WINDOW * steps + 1), MORE_LANES, steps, FINE_RATE)


def _descend(weights: Weights, text: np.ndarray, lanes: int, total: int, top_rate: float) -> Weights:
    """The weights after ``total`` steps of a window each, over a text of as many equal lanes."""
    length = (len(text) - 1) // lanes
    words = text[1 : 1 + lanes * length].reshape(lanes, length).T
    before = text[: lanes * length].reshape(lanes, length).T
    weights = {name: w.copy() for name, w in weights.items()}
    sums, squares = ({name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2))
    h = np.zeros((lanes, HIDDEN), np.float32)
    for step in range(total):
        at = step % (length // WINDOW) * WINDOW
        slopes, h = window_slopes(weights, before[at : at + WINDOW], words[at : at + WINDOW], h)
        rate = np.float32(top_rate * min(1, (step + 1) / 50) * (1 - step / total))
        grown = np.float32(rate / (1 - 0.9 ** (step + 1)) * np.sqrt(1 - 0.99 ** (step + 1)))
        for name, slope in slopes.items():
            _adam(weights[name].reshape(-1), slope.reshape(-1), sums[name].reshape(-1), squares[name].reshape(-1), grown)
    return weights


def _adam(weights: np.ndarray, slopes: np.ndarray, sums: np.ndarray, squares: np.ndarray, rate: np.float32) -> None:
    """One step of Adam, in place. Its two averages are held as sums, ten and a hundred times as large."""
    for at in range(0, len(weights), CHANGED):
        slope, total, square = (a[at : at + CHANGED] for a in (slopes, sums, squares))
        total *= 0.9
        total += slope
        slope *= slope
        square *= 0.99
        square += slope
        change = np.sqrt(square)
        change += 1e-7
        np.divide(total, change, out=change)
        change *= rate
        weights[at : at + CHANGED] -= change


def log_likelihoods(weights: Weights, documents: Sequence[np.ndarray]) -> np.ndarray:
    """The natural logarithm of the probability of each whole document, its end included.

    Documents of like length advance side by side, the longest first so that those still
    going on stand together. Each carries its state from window to window to its end.
    """
    order = np.argsort([-len(d) for d in documents], kind="stable")
    out = np.zeros(len(documents))
    for a in range(0, len(order), SCORED_LANES):
        lanes = order[a : a + SCORED_LANES]
        out[lanes] = _side_by_side(weights, [documents[i] for i in lanes])
    return out


def _side_by_side(weights: Weights, documents: Sequence[np.ndarray]) -> np.ndarray:
    """The same for documents by falling length."""
    sizes, total = np.array([len(d) for d in documents], np.int64), np.zeros(len(documents))
    text, starts = np.concatenate(documents), offsets(sizes)[:-1]
    h, before = np.zeros((len(documents), HIDDEN), np.float32), np.full(len(documents), END)
    t, longest = 0, int(sizes[0])
    while t < longest:
        states, words = [], []
        live = np.searchsorted(-sizes, -t)  # documents longer than t
        for t in range(t, min(longest, t + max(WINDOW, SCORED_WORDS // live))):
            live = np.searchsorted(-sizes, -t)
            h = _step(weights, before[:live], h[:live])[0]
            before = text[starts[:live] + t]
            states.append(h)
            words.append(before)
        t += 1
        rows = np.concatenate([np.arange(len(w)) for w in words])
        total += np.bincount(rows, log_probabilities(weights, np.concatenate(states), np.concatenate(words)), len(total))
    return total
