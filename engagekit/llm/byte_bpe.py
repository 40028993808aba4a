"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

Texts are cut into words, numbers, symbol runs and white space as the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

would cut them, but without a regular expression. Every character has a class,
and every class is a transition function of a small automaton. Composing
functions is associative, so the automaton's state at every character of a
batch comes from a blocked prefix scan over arrays. A token starts wherever the
state before a character and the character's class say so.

The slices between these boundaries are encoded by merging the adjacent pair of
lowest rank first. Results are cached by slice, and the slices missing from the
cache are merged together, as rows of one matrix. The byte offsets of the tokens
follow from the ids, whose byte lengths are known, so any range of a text can be
decoded alone.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from engagekit.llm.batches import chunks, code_points, map_texts, offsets

# Character classes. The apostrophe that opens a one- or two-letter English
# contraction has a class of its own; BREAK separates texts.
LETTER, NUMBER, OTHER, SPACE, BLANK, SHORT, LONG, BREAK = range(8)
# States: at a token's start, inside a run of letters, numbers or symbols, after
# a plain space, after other white space, one or two letters before a
# contraction's end.
START, IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_SPACE, AFTER_BLANK, ONE_LEFT, TWO_LEFT = range(8)
_STATES = 8
# The characters with the Unicode property White_Space, as ranges.
WHITE_SPACE = ((0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
               (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000))
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")

_BLOCK = 64
_NONE = np.int32(np.iinfo(np.int32).max)
_MATRIX_BYTES = 48
_CACHED_PIECES = 600_000


def _transition(state: int, symbol: int) -> int:
    if state in (ONE_LEFT, TWO_LEFT) and symbol != BREAK:
        return START if state == ONE_LEFT else ONE_LEFT
    if symbol in (SHORT, LONG) and state in (IN_OTHER, AFTER_SPACE):
        return IN_OTHER
    return {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER, SPACE: AFTER_SPACE, BLANK: AFTER_BLANK,
            SHORT: ONE_LEFT, LONG: TWO_LEFT, BREAK: START}[symbol]


def _starts_token(state: int, symbol: int) -> bool:
    """Whether a token starts at a character; the end of white space is decided apart."""
    if symbol == BREAK:
        return True
    if state in (ONE_LEFT, TWO_LEFT):
        return False
    joined = {LETTER: (IN_LETTERS, AFTER_SPACE), NUMBER: (IN_NUMBERS, AFTER_SPACE), SPACE: (AFTER_SPACE, AFTER_BLANK),
              BLANK: (AFTER_SPACE, AFTER_BLANK)}
    return state not in joined.get(symbol, (IN_OTHER, AFTER_SPACE))


class Scanner:
    """Prefix compositions of the automaton's transition functions."""

    def __init__(self) -> None:
        symbols = [tuple(_transition(s, c) for s in range(_STATES)) for c in range(8)]
        functions = [*dict.fromkeys([*symbols, tuple(range(_STATES))])]
        known = {f: i for i, f in enumerate(functions)}
        for f in functions:  # grows while new compositions turn up
            for g in symbols:
                if (h := tuple(g[s] for s in f)) not in known:
                    known[h] = len(functions)
                    functions.append(h)
        self.of_symbol = np.array([known[f] for f in symbols], dtype=np.uint16)
        self.identity = known[tuple(range(_STATES))]
        self.count = len(functions)
        self.then = np.array([[known[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint16).ravel()
        self.apply = np.array(functions, dtype=np.uint8).ravel()

    def prefix(self, f: np.ndarray) -> np.ndarray:
        """The composition of all functions up to each position."""
        if len(f) <= 1:
            return f
        rows = -(-len(f) // _BLOCK)
        grid = np.full(rows * _BLOCK, self.identity, dtype=np.uint16)
        grid[: len(f)] = f
        grid = np.ascontiguousarray(grid.reshape(rows, _BLOCK).T)
        for j in range(1, _BLOCK):
            grid[j] = self.then[grid[j - 1] * self.count + grid[j]]
        if rows > 1:
            before = self.prefix(grid[-1].copy())[:-1]
            grid[:, 1:] = self.then[before * self.count + grid[:, 1:]]
        return grid.T.ravel()[: len(f)]

    def states(self, symbols: np.ndarray) -> np.ndarray:
        """The state before each character, from START."""
        after = self.apply[self.prefix(self.of_symbol[symbols]) * _STATES + START]
        return np.concatenate([np.zeros(1, np.uint8), after[:-1]])


@functools.cache
def _scanner() -> Scanner:
    return Scanner()


@functools.cache
def _classes() -> np.ndarray:
    """The class of every code point, contractions apart."""
    table, every = np.full(0x110000, OTHER, np.uint8), "".join(map(chr, range(0x110000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            table[slice(*run.span())] = kind
    for first, last in WHITE_SPACE:
        table[first : last + 1] = BLANK
    table[0x20] = SPACE
    return table


@functools.cache
def _start_table() -> np.ndarray:
    return np.array([_starts_token(s, c) for s in range(_STATES) for c in range(8)])


def boundaries(texts: Sequence[str]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, each followed by a line feed; where pieces start; the first piece of each text.

    The line feeds are pieces too, so piece ``first[i + 1] - 1`` belongs to no text.
    """
    joined = "\n".join([*texts, ""])
    cps = code_points(joined)
    breaks = offsets([len(t) + 1 for t in texts])[1:] - 1
    symbols = _classes()[cps]
    symbols[breaks] = BREAK
    for i in np.flatnonzero(cps == 0x27).tolist():
        if joined[i + 1] in SHORT_ENDINGS:
            symbols[i] = SHORT
        elif joined[i + 1 : i + 3] in LONG_ENDINGS:
            symbols[i] = LONG
    starts = _start_table()[_scanner().states(symbols) * np.uint8(8) + symbols]
    # The last of several white-space characters before other text stands apart.
    white = (symbols == SPACE) | (symbols == BLANK)
    starts[:-1] |= white[:-1] & ~white[1:] & (symbols[1:] != BREAK)
    data = joined.encode("utf-8", "surrogatepass")
    at = np.flatnonzero(starts)
    first = np.concatenate([[0], np.searchsorted(at, breaks) + 1])
    if len(data) != len(cps):
        width = 1 + (cps > 0x7F).astype(np.int64) + (cps > 0x7FF) + (cps > 0xFFFF)
        at = (np.cumsum(width) - width)[at]
    return data, np.append(at, len(data)), first


class PairRanks:
    """Rank of the token that two adjacent tokens merge into: an open-addressing table of arrays."""

    def __init__(self, pairs: dict[tuple[int, int], int]) -> None:
        both = np.array([*pairs], dtype=np.uint64).reshape(-1, 2)
        keys, values = both[:, 0] << np.uint64(32) | both[:, 1], np.fromiter(pairs.values(), np.int32, len(pairs))
        self.bits = max(10, int(4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, np.iinfo(np.uint64).max, dtype=np.uint64)
        self.values = np.full(1 << self.bits, _NONE, dtype=np.int32)
        slot = self._slot(keys)
        while len(keys):
            slot &= (1 << self.bits) - 1
            free = np.flatnonzero(self.values[slot] == _NONE)
            _, one = np.unique(slot[free], return_index=True)
            put = free[one]
            self.keys[slot[put]], self.values[slot[put]] = keys[put], values[put]
            rest = np.ones(len(keys), dtype=bool)
            rest[put] = False
            keys, values, slot = keys[rest], values[rest], slot[rest] + 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks, or the largest int32 for pairs that do not merge."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.values[slot], _NONE)
        rest = np.flatnonzero((out == _NONE) & (self.values[slot] != _NONE))
        while len(rest):
            slot[rest] = (slot[rest] + 1) & ((1 << self.bits) - 1)
            here = slot[rest]
            out[rest] = np.where(self.keys[here] == keys[rest], self.values[here], _NONE)
            rest = rest[(out[rest] == _NONE) & (self.values[here] != _NONE)]
        return out


class Encoder:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file; a token's id is its rank."""

    def __init__(self, rank_file: bytes) -> None:
        ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_file.splitlines() if line)}
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(t) for t in self.tokens], dtype=np.int32)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.pairs = PairRanks(
            {
                (ranks[t[:i]], ranks[t[i:]]): r
                for t, r in ranks.items()
                for i in range(1, len(t))
                if t[:i] in ranks and t[i:] in ranks
            }
        )
        self.known = {t: r.to_bytes(4, "little") for t, r in ranks.items()}
        self.cache = dict(self.known)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        for a, b in chunks(texts):
            data, at, first = boundaries(texts[a:b])
            ends = at.tolist()
            pieces = [data[i:j] for i, j in zip(ends, ends[1:])]
            if len(self.cache) > len(self.known) + _CACHED_PIECES:
                self.cache = dict(self.known)
            cache = self.cache
            if missing := [*set(pieces).difference(cache)]:
                cache.update(zip(missing, self.merge(missing)))
            first = first.tolist()
            out += [b"".join(map(cache.__getitem__, pieces[i : j - 1])) for i, j in zip(first, first[1:])]
        return out

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ``ids``, as returned by ``encode``, stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def token_ends(self, ids: bytes) -> np.ndarray:
        """For each token, the offset in the text's UTF-8 bytes at which it ends."""
        return np.cumsum(self.lengths[np.frombuffer(ids, dtype="<u4")], dtype=np.int64)

    def merge(self, pieces: Sequence[bytes]) -> list[bytes]:
        """The ids of pieces that are not themselves tokens."""
        order = sorted(range(len(pieces)), key=lambda i: len(pieces[i]))
        out: list[bytes] = [b""] * len(pieces)
        short = sum(len(p) <= _MATRIX_BYTES for p in pieces)
        for k in range(0, short, 4096):
            some = order[k : min(k + 4096, short)]
            for i, ids in zip(some, self._merge_matrix([pieces[i] for i in some])):
                out[i] = ids
        for i in order[short:]:
            out[i] = self._merge_long(pieces[i])
        return out

    def _merge_matrix(self, pieces: list[bytes]) -> list[bytes]:
        """One row of tokens for each piece; each round merges the best pair of every row."""
        width = len(pieces[-1]) + 1
        grid = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        tokens, length = self.byte_ids[grid], np.array([len(p) for p in pieces])
        ranks = self.pairs.find(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(-1, width - 1)
        columns = np.arange(width)
        ranks[columns[:-1] >= length[:, None] - 1] = _NONE
        live, done, done_length = np.arange(len(pieces)), np.zeros_like(tokens), np.zeros_like(length)
        while len(live):
            best = ranks.argmin(1)
            rank = ranks[np.arange(len(live)), best]
            if (end := rank == _NONE).any():
                done[live[end], : tokens.shape[1]], done_length[live[end]] = tokens[end], length[end]
                go = ~end
                live, tokens, ranks, length, best, rank = live[go], tokens[go], ranks[go], length[go], best[go], rank[go]
                if not len(live):
                    break
            row, length = np.arange(len(live)), length - 1
            tokens[row, best] = rank
            # The right token and the pair's rank go, so the matrix narrows by a column.
            width = tokens.shape[1] - 1
            tokens = tokens[columns[: width + 1] != best[:, None] + 1].reshape(-1, width)
            ranks = ranks[columns[:width] != best[:, None]].reshape(-1, width - 1)
            inner = np.flatnonzero(best < length - 1)
            right = best[inner]
            ranks[inner, right] = self.pairs.find(tokens[inner, right], tokens[inner, right + 1])
            inner = np.flatnonzero(best > 0)
            left = best[inner] - 1
            ranks[inner, left] = self.pairs.find(tokens[inner, left], tokens[inner, left + 1])
        data = done[columns < done_length[:, None]].astype("<u4").tobytes()
        ends = (4 * offsets(done_length)).tolist()
        return [data[i:j] for i, j in zip(ends, ends[1:])]

    def _merge_long(self, piece: bytes) -> bytes:
        """One long piece, with a heap of its pairs."""
        n, ranks = len(piece), self.ranks
        ends = [*range(1, n + 1)]  # of the token that starts at each byte; 0 where none starts
        before = [*range(-1, n - 1)]
        heap: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if 0 <= i and (j := ends[i]) < n and (rank := ranks.get(piece[i : ends[j]])) is not None:
                heapq.heappush(heap, (rank, i, ends[j]))

        for i in range(n - 1):
            offer(i)
        while heap:
            _, i, end = heapq.heappop(heap)
            if not (0 < (j := ends[i]) < n and ends[j] == end):
                continue  # one of the two has since merged with another
            ends[i], ends[j] = end, 0
            if end < n:
                before[end] = i
            offer(i)
            offer(before[i])
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : ends[i]]])
            i = ends[i]
        return np.array(ids, dtype="<u4").tobytes()


@functools.lru_cache(maxsize=2)
def encoder(rank_file: bytes) -> Encoder:
    """One encoder, with its cache, for each Python worker and rank file."""
    return Encoder(rank_file)


def read_file(path: str) -> bytes:
    """A tokenizer's file; it travels to the workers, which need not see the path."""
    with open(path, "rb") as f:
        return f.read()


def encode(
    docs: DataFrame,
    rank_path: str,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    with_offsets: bool = False,
) -> DataFrame:
    """Token ids of every text as ``token_ids`` (array of int), beside the ``keep`` columns.

    ``with_offsets`` adds ``token_ends``: for each token, the byte offset at
    which it ends. Null and empty texts have no tokens; repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_file(rank_path))

    def compute(texts: list[str]) -> list[pa.Array]:
        model = encoder(shared.value)
        coded = model.encode(texts)
        starts = pa.array(offsets([len(x) // 4 for x in coded]), pa.int32())
        out = [pa.ListArray.from_arrays(starts, pa.array(np.frombuffer(b"".join(coded), dtype="<i4")))]
        if with_offsets:
            ends = np.concatenate([np.zeros(0, np.int64), *map(model.token_ends, coded)])
            out.append(pa.ListArray.from_arrays(starts, pa.array(ends, pa.int32())))
        return out

    new = "token_ids array<int>" + ", token_ends array<int>" * with_offsets
    return map_texts(docs, keep, text_col, new, compute)


def decode(tokens: DataFrame, rank_path: str, keep: Sequence[str] = ("doc_id",), ids_col: str = "token_ids") -> DataFrame:
    """The texts that ``encode`` was given, as ``text``, beside the ``keep`` columns; null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(read_file(rank_path))
    source = tokens.select(*keep, ids_col)
    schema = StructType([*source.schema.fields[:-1], StructField("text", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model = encoder(shared.value)
            ids = (np.array(x or [], dtype="<u4").tobytes() for x in batch.column(batch.num_columns - 1).to_pylist())
            texts = pa.array([model.decode(x).decode("utf-8", "replace") for x in ids], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], schema.names)

    return source.mapInArrow(run, schema)


def round_trip(docs: DataFrame, rank_path: str, keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids, and return digests of both beside the ``keep`` columns.

    Adds ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned
    32-bit integers) and ``decoded_sha256`` (of the decoded bytes, which are the
    text's UTF-8 bytes). Null and empty texts have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_file(rank_path))

    def compute(texts: list[str]) -> list[pa.Array]:
        model = encoder(shared.value)
        coded = model.encode(texts)
        return [
            pa.array([len(x) // 4 for x in coded], pa.int64()),
            pa.array([hashlib.sha256(x).hexdigest() for x in coded], pa.string()),
            pa.array([hashlib.sha256(model.decode(x)).hexdigest() for x in coded], pa.string()),
        ]

    return map_texts(docs, keep, text_col, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", compute)


def token_counts(docs: DataFrame, rank_path: str, keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """The number of tokens of every text, as ``n_tokens``, beside the ``keep`` columns."""
    shared = docs.sparkSession.sparkContext.broadcast(read_file(rank_path))

    def compute(texts: list[str]) -> list[pa.Array]:
        return [pa.array([len(x) // 4 for x in encoder(shared.value).encode(texts)], pa.int64())]

    return map_texts(docs, keep, text_col, "n_tokens bigint", compute)
