"""Group the spellings of a word: variants one edit apart, led by the most frequent one.

Words that differ by one inserted, deleted or replaced character are found with
asymmetric signatures (Qin et al., SIGMOD 2011). The shorter word of a pair is cut into
two disjoint chunks, its first and last halves. One edit leaves one of them whole, and
moves it by one place at most. So the pair meets where a chunk of the one word equals a
positional gram of the other within a shift of one. The rest of the word, in which the
edit must lie, is cut the same way again, so that common beginnings and endings do
not bring every word that has them together. Pairs that meet are then verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.llm.batches import count_words

MIN_LENGTH = 5
MIN_COUNT = 3
# A variant's leading form is at least so many times as frequent.
LEAD = 2

# Latin-1 bytes: letters A-Z in lower case, those of 0xC0 and above as they are, all else a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def letter_runs(text: str) -> list[bytes]:
    """The maximal runs of Latin letters in a text, as UTF-8."""
    return text.encode("latin-1", "replace").translate(_LETTERS).decode("latin-1").encode().split()


def vocabulary(
    docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """(word, n): the words of all whole texts, with A-Z in lower case, that are long and frequent enough."""
    words = count_words(docs, text_col, letter_runs).select(F.col("word").cast("string").alias("word"), "n")
    return words.where((F.length("word") >= min_length) & (F.col("n") >= min_count))


def _halves(word: Column, length: Column) -> Column:
    """(side, part, rest): the first and the last half of a word of ``length``, each with what it leaves.

    Of a word longer by one, these are the grams that equal the halves if the word has an
    insertion: the first half in its place, or the last one moved by one.
    """
    half = F.floor(length / 2).cast("int")
    rest = F.length(word) - half
    return F.array(
        F.struct(F.lit(0).alias("side"), word.substr(F.lit(1), half).alias("part"), word.substr(half + 1, rest).alias("rest")),
        F.struct(F.lit(1).alias("side"), word.substr(rest + 1, half).alias("part"), word.substr(F.lit(1), rest).alias("rest")),
    )


def _signatures(word: Column, length: Column) -> Column:
    """Every half of the word with every half of its rest, for partners of ``length``."""
    rest_length = length - F.floor(length / 2).cast("int")

    def with_rest(outer: Column) -> Column:
        names = {"length": length, "side": outer["side"], "part": outer["part"]}
        return F.transform(
            _halves(outer["rest"], rest_length),
            lambda inner: F.struct(
                *[c.alias(n) for n, c in names.items()], inner["side"].alias("inner_side"), inner["part"].alias("inner_part"), outer["rest"].alias("rest")
            ),
        )

    return F.flatten(F.transform(_halves(word, length), with_rest))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every two words one edit apart, each in both roles."""
    size, key = F.length("word"), ["length", "side", "part", "inner_side", "inner_part"]
    shorter = words.select(F.inline(_signatures(F.col("word"), size)), F.col("word").alias("a"), F.col("n").alias("a_n"))
    # Partners are as long as the chunked word, or longer by one.
    longer = F.concat(_signatures(F.col("word"), size), _signatures(F.col("word"), size - 1))
    longer = words.select(F.inline(longer).alias(*key, "other_rest"), F.col("word").alias("b"), F.col("n").alias("b_n"))

    def first_time(side: str, part: str, a: str, b: str) -> Column:
        # Words that agree on both sides are taken at the first one only.
        return (F.col(side) == 0) | (F.left(F.col(a), F.length(part)) != F.left(F.col(b), F.length(part)))

    met = first_time("side", "part", "a", "b") & first_time("inner_side", "inner_part", "rest", "other_rest")
    ordered = (F.length("b") > F.col("length")) | (F.col("a") < F.col("b"))
    pairs = shorter.join(longer, key).where(ordered & met & (F.levenshtein("rest", "other_rest", 1) == 1))
    return pairs.select(F.inline(F.array(*[F.struct(*[F.col(c).alias(n) for c, n in role]) for role in _ROLES])))


_NAMES = ("word", "n", "near", "near_n")
_ROLES = ([*zip(("a", "a_n", "b", "b_n"), _NAMES)], [*zip(("b", "b_n", "a", "a_n"), _NAMES)])


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where following the forms ends.

    Each round doubles the steps followed. A form is more frequent than its word by the
    factor ``LEAD``, so paths are short and never close.
    """
    found = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = found.join(onward, "root", "left")
        found = moved.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        if found.where("moved").isEmpty():
            return found.select("word", "root")


def variants(words: DataFrame, lead: int = LEAD) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each different word of (word, n).

    ``n_near`` words are one edit away. The most frequent of them, of equal ones the first in
    code-point order, is the word's ``form`` if it is ``lead`` times as frequent;
    ``root`` is where the forms lead. Words without a form are their own root.
    """
    words = words.checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    leads = -F.col("best.rank") >= lead * F.col("n")
    joined = words.join(near, "word", "left").select(
        "word",
        F.when(leads, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, -F.col("best.rank")).alias("form_n"),
    )
    joined = joined.checkpoint()
    ends = roots(joined.where(F.col("form").isNotNull()))
    return joined.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
