"""Personal data: identifiers in text, and the terms in the same text that give them away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. Removing
them is not enough when another term of the text, such as a name, stands for the same person.
Following information-theoretic sanitisation (Sanchez and Batet, JASIST 2016), the corpus
tells how much a term discloses: the pointwise mutual information of the term and an
identifier, or any identifier of its kind, as a share of what that one's own
information content is. Counts are smoothed, so an identifier that occurs once is
judged like any other. A term that discloses more than a set share, and makes the
identifier likelier than not, is a span to generalise or remove as well. Every word is held
against each identifier of its texts and against their kinds.

All counts are of different texts, so copies of a text are one piece of evidence.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.llm.batches import chunks, map_texts
from engagekit.llm.sized import KEY, named_again, numbers, row_keys, sized, with_row_keys
from engagekit.llm.spans import replaced

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
# An e-mail address from the start of its local part.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Whatever the other kinds are made of: none of their matches reaches outside such a run.
_NUMERIC = re.compile(r"[0-9+][\x20()+.0-9-]+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = regex.compile(r"\p{L}{3,}")

# A term needs this share of the information of an identifier, or of its kind.
DISCLOSURE = 0.8
# So many texts with the identifier's usual rate are added to those with a term. A word
# written like a name needs less evidence than others.
PRIOR_NAME, PRIOR_OTHER = 1, 2

Span = tuple[str, int, int]


def _is_ip(match: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in match.split("."))


def _is_card(match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    doubled = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (doubled + sum(digits[-1::-2])) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


_NUMBERS: tuple[tuple[str, re.Pattern, Callable[[str], bool]], ...] = (
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
)


def _emails(text: str) -> Iterator[Span]:
    """Matches of the pattern, tried only where an @ follows a local part."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _EMAIL.match(text, start) if start < at else None
        if match:
            done = match.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def identifiers(text: str) -> list[Span]:
    """(kind, start, end) of every identifier, by start and then by kind."""
    found = [*_emails(text)]
    for run in _NUMERIC.finditer(text):
        for kind, pattern, valid in _NUMBERS:
            found += [(kind, *m.span()) for m in pattern.finditer(text, *run.span()) if valid(m[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def words_apart(text: str, spans: Sequence[Span]) -> Iterator[tuple[str, int, int, bool]]:
    """(word, start, end, whether it is written like a name) of every word outside the identifiers.

    Names have a capital inside a sentence.
    """
    taken, i = sorted((a, b) for _, a, b in spans), 0
    for word in _WORD.finditer(text):
        a, b = word.span()
        while i < len(taken) and taken[i][1] <= a:
            i += 1
        if i == len(taken) or taken[i][0] >= b:
            yield word[0], a, b, text[a].isupper() and a > 1 and text[a - 1] == " " and text[a - 2] not in ".!?:"


_SPANS = "array<struct<kind:string,start:int,end:int>>"
_WORDS = "array<struct<word:string,start:int,end:int,like_name:boolean>>"


def find(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """``base`` spans, their ``names`` and the ``words`` they may be known by, for every whole text, beside the ``keep`` columns.

    The names are those of the identifiers and of their kinds.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    word = pa.struct([("word", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("like_name", pa.bool_())])
    types = [pa.list_(span), pa.list_(pa.string()), pa.list_(word)]

    def compute(texts: list[str]) -> list[pa.Array]:
        parts = [[pa.array([], t) for t in types]]
        for a, b in chunks(texts):
            base = [identifiers(t) for t in texts[a:b]]
            names = [sorted({n for k, x, y in s for n in (k, f"{k}:{t[x:y]}")}) for t, s in zip(texts[a:b], base)]
            words = [words_apart(t, s) if s else () for t, s in zip(texts[a:b], base)]
            rows = (
                [[dict(zip(("kind", "start", "end"), s)) for s in x] for x in base],
                names,
                [[dict(zip(word.names, w)) for w in x] for x in words],
            )
            parts.append([pa.array(r, t) for r, t in zip(rows, types)])
        return [pa.concat_arrays(column) for column in zip(*parts)]

    return map_texts(docs, keep, text_col, f"base {_SPANS}, names array<string>, words {_WORDS}", compute)


def _text_key(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("_text_key")


def term_frequency(docs: DataFrame, keys: DataFrame, text_col: str) -> DataFrame:
    """(term, with_term): in how many different texts each word's hash occurs; ``keys`` has the _text_key of every row."""
    copies = sized(keys.groupBy("_text_key").agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1))
    words = F.array_distinct(F.split(F.lower(F.coalesce(text_col, F.lit(""))), r"[^\p{L}]+"))
    split = docs.select(_text_key(text_col), words.alias("_terms"))
    # The copies of a text share its one vote.
    votes = split.join(copies, "_text_key", "left").select(F.explode("_terms").alias("term"), (1 / F.coalesce("_copies", F.lit(1))).alias("_vote"))
    return votes.groupBy(_term(F.col("term")).alias("term")).agg(F.round(F.sum("_vote")).alias("with_term"))


def disclosing_terms(found: DataFrame, frequency: DataFrame, texts: int, disclosure: float) -> DataFrame:
    """(term, name) pairs in which a word's hash gives away an identifier or a kind, from the rows of ``find``."""
    once = found.where(F.size("names") > 0).dropDuplicates(["_text_key"]).select("_text_key", "names", "words")
    sizes = once.select(F.explode("names").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("with_name")).checkpoint()
    is_kind = F.col("name").isin(*KINDS)

    def discloses(both: Column | int, with_term: Column | int, with_name: Column, prior: Column | int) -> Column:
        # The name's rate among texts with the term, with the prior's texts at the usual rate.
        rate = with_name / texts
        share = (both + prior * rate) / (with_term + prior)
        return (rate < 1) & (share >= 0.5) & (F.log(share) >= (1 - disclosure) * F.log(rate))

    # One text is too little for a word that is not written like a name, unless there are hardly any
    # texts. So such words need no pairs with the many identifiers that occur in one text.
    with_name = F.col("with_name")
    open_to_all = sizes.where(~is_kind & ((with_name > 1) | discloses(1, 1, with_name, PRIOR_OTHER))).select("name")
    by_text = once.select("_text_key", F.explode("names").alias("name")).join(open_to_all, "name")
    once = once.join(by_text.groupBy("_text_key").agg(F.collect_list("name").alias("open")), "_text_key", "left")
    # Whether a word is written like a name goes into the free bit of its hash: Spark finds equal
    # numbers in an array by hashing, but compares structs with each other. A word written in
    # both ways in one text is counted once, as a name.
    hashes = lambda like_name: F.transform(F.filter("words", lambda w: w["like_name"] == like_name), lambda w: _term(w["word"]))
    likes = F.array_distinct(hashes(True))
    codes = F.concat(F.transform(likes, lambda h: h + 1), F.array_except(hashes(False), likes))
    kinds_and_open = F.concat(F.filter("names", lambda n: n.isin(*KINDS)), F.coalesce("open", F.array().cast("array<string>")))
    code = F.col("code")
    pairs = once.select("names", kinds_and_open.alias("others"), F.explode(codes).alias("code"))
    pairs = pairs.withColumns({"term": code.bitwiseAND(-2), "like_name": code.bitwiseAND(1) == 1})
    pairs = pairs.select("term", "like_name", F.explode(F.when(F.col("like_name"), F.col("names")).otherwise(F.col("others"))).alias("name"))
    both = pairs.groupBy("term", "name").agg(F.count(F.lit(1)).alias("both"), F.bool_or("like_name").alias("like_name"))
    # There are four kinds, with most of the pairs, so their sizes are constants instead of a join.
    kinds = {r["name"]: r["with_name"] for r in sizes.where(is_kind).collect()}
    of_kind = F.coalesce(*[F.when(F.col("name") == k, F.lit(n)) for k, n in kinds.items()], F.lit(0).cast("bigint"))
    counted = both.where(is_kind).withColumn("with_name", of_kind).unionByName(both.where(~is_kind).join(sizes, "name"))
    prior = F.when(F.col("like_name"), PRIOR_NAME).otherwise(PRIOR_OTHER)
    # Most words fail even if they occur in no other text, and need not be looked up.
    likely = counted.where(discloses(F.col("both"), F.col("both"), with_name, prior))
    with_term = F.greatest("with_term", "both")
    return likely.join(frequency, "term").where(discloses(F.col("both"), with_term, with_name, prior)).select("term", "name")


def _term(word: Column) -> Column:
    """A word's hash, whatever its capitals, with the last bit free."""
    return F.xxhash64(F.lower(word)).bitwiseAND(-2)


def scan(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    disclosure: float = DISCLOSURE,
) -> DataFrame:
    """The personal data of every row, beside the ``keep`` columns.

    ``base`` holds the identifiers' spans, ``terms`` every
    occurrence of words that disclose one of them. Null and empty texts have none;
    repeated rows stay.
    """
    names = [f"_keep{i}" for i in range(len(keep))]
    inner = docs.select(*[F.col(c).alias(n) for c, n in zip(keep, names)], _text_key(text_col), F.col(text_col).alias("_text"))
    found = find(inner, [*names, "_text_key"], "_text").withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    keys = found.select("_text_key")
    pairs = sized(disclosing_terms(found, term_frequency(docs, keys, text_col), max(1, keys.distinct().count()), disclosure))
    words = found.where(F.size("words") > 0).select("_row", "names", F.inline("words")).withColumn("term", _term(F.col("word")))
    marked = words.join(pairs, "term").where(F.array_contains("names", F.col("name"))).select("_row", "start", "end").distinct()
    spans = marked.select("_row", F.struct(F.lit(TERM).alias("kind"), "start", "end").alias("s"))
    by_row = spans.groupBy("_row").agg(F.collect_list("s").alias("terms"))
    joined = found.select("_row", *names, "base").join(by_row, "_row", "left")
    return joined.select(
        *[F.col(n).alias(c) for c, n in zip(keep, names)], "base", F.coalesce("terms", F.array().cast(_SPANS)).alias("terms")
    )


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **scan_options) -> DataFrame:
    """``docs`` with identifiers, and terms that disclose them, generalised to their kind in brackets.

    Null and empty texts stay as they are, and so does the number of repeated rows.
    """
    keyed = row_keys(docs, id_col, text_col, text_col)
    spans = scan(keyed, KEY, text_col, **scan_options).select(*KEY, F.concat("base", "terms").alias("_private"))
    private = sized(spans.where(F.size("_private") > 0).dropDuplicates([*KEY]))
    joined = with_row_keys(docs, id_col, text_col).join(private, [*KEY], "left")
    column = numbers(docs)[docs.columns.index(text_col)]
    text = F.when(F.col("_private").isNull(), F.col(column)).otherwise(replaced(F.col(column), F.col("_private")))
    return named_again(joined.withColumn(column, text), docs)
