"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

from engagekit.llm import spelling
from tests.llm.samples import no_documents, odd_documents


def _near(a, b):
    """One inserted, deleted or replaced character apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _variants(words):
    forms = {}
    near = {w: [v for v in words if _near(v, w)] for w in words}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 2 * n else None
    out = set()
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        out.add((w, forms[w], root, n, len(near[w]), words.get(forms[w])))
    return out


def test_variants_equal_brute_force(spark):
    pick = random.Random(3)
    words = {"".join(pick.choices("abé", k=pick.randrange(5, 9))): pick.choice([3, 4, 6, 7, 12, 30, 30, 99]) for _ in range(700)}
    words |= {"aaaaa": 5, "aaaaaa": 11, "aaaaaaa": 22, "aaaaaaaa": 44, "ÿÿÿÿÿ": 3}
    found = spelling.variants(spark.createDataFrame([*words.items()], "word string, n long")).collect()
    assert len(found) == len(words) and {tuple(r) for r in found} == _variants(words)


def test_words_of_odd_documents(spark):
    texts = ["Colour, colour; COLOUR colours-colours ÀÉÎõü×", None, "", "日本 colour\x00colours 1olour2 abcd abcd abcd", "ÀÉÎõü× Ł ÀÉÎõü×Łx"]
    docs = odd_documents(spark, texts)
    runs = Counter()
    for r in docs.collect():
        runs.update(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in re.findall("[A-Za-zÀ-ÿ]+", r["text"] or ""))
    want = {(w, n) for w, n in runs.items() if len(w) >= 5 and n >= 3}
    assert len(want) == 3 and {tuple(r) for r in spelling.vocabulary(docs).collect()} == want
    assert spelling.variants(spelling.vocabulary(no_documents(spark))).isEmpty()
