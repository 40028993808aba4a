"""Near-duplicates, contained items and nearest vectors against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from engagekit.llm import decontaminate, near_duplicates, vector_search
from tests.llm.samples import no_documents, odd_documents, prose


def _simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_the_definition():
    for text in ["", " ", "One", "a b c", "A b C d E a b c d", prose(3), "É é x y z w " * 9]:
        assert near_duplicates.fingerprint(text) == _simhash(text)


def test_any_two_fingerprints_up_to_four_bits_apart_share_a_key():
    pick = random.Random(1)
    pairs = []
    for _ in range(4000):
        a = pick.getrandbits(64)
        pairs += [a, a ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 4)))]
    keys, rows = near_duplicates.golay_keys(np.array(pairs, dtype=np.uint64))
    by_row = [set() for _ in pairs]
    for key, row in zip(keys.tolist(), rows.tolist()):
        by_row[row].add(key)
    assert all(a & b for a, b in zip(by_row[::2], by_row[1::2]))
    assert max(map(len, by_row)) <= 33


@pytest.mark.parametrize("max_bits", [3, 4])
@pytest.mark.parametrize("max_group", [near_duplicates.MAX_GROUP, 20])  # compared in one task, or too large for one
@pytest.mark.parametrize("centres", [1, 40])  # one dense cloud, and many small ones
def test_links_connect_what_brute_force_connects(spark, monkeypatch, centres, max_group, max_bits):
    monkeypatch.setattr(near_duplicates, "MAX_GROUP", max_group)
    pick = random.Random(2)
    prints = set()
    for _ in range(centres):
        centre = pick.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 5))) for _ in range(600 // centres)}
    values = np.array(sorted(prints), dtype=np.uint64)
    close = np.bitwise_count(values[:, None] ^ values) <= max_bits

    def groups(pairs):
        root = list(range(len(values)))

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in pairs:
            a, b = sorted((find(a), find(b)))
            root[b] = a
        return [find(x) for x in range(len(values))]

    frame = spark.createDataFrame([(v,) for v in values.view(np.int64).tolist()], "simhash long").repartition(5)
    at = {v: i for i, v in enumerate(values.view(np.int64).tolist())}
    links = [(at[r["a"]], at[r["b"]]) for r in near_duplicates.links(frame, max_bits).collect()]
    assert all(close[a, b] for a, b in links)
    assert groups(links) == groups(np.argwhere(close).tolist())


def test_near_duplicate_groups_and_survivors(spark):
    one = prose(1, 400)
    docs = odd_documents(spark, [one, one + " end", prose(2), one.upper(), None, "", " "])
    found = {(r["doc_id"], r["component_id"]) for r in near_duplicates.groups(docs).collect()}
    assert found == {(0, 0), (1, 0), (2, 2), (3, 0), (4, 4), (5, 4), (6, 4), (None, 4)}
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 4]
    assert near_duplicates.groups(no_documents(spark)).isEmpty()


def test_contained_items_equal_brute_force(spark):
    items = [(i, prose(i, 8 + 5 * i)) for i in range(1, 9)] + [(20, "too short"), (21, None), (None, prose(30))]
    table = spark.createDataFrame(items, "item_id long, text string")
    cut = prose(5, 33).split()
    texts = [
        prose(100, 900) + " " + prose(3, 23).upper() + "! " + prose(101, 500),
        " ".join([*cut[:29], "changed", *cut[30:]]),  # 25 of 29 shingles remain
        " ".join([*cut[:10], "changed", *cut[11:20], "changed", *cut[21:]]),
        prose(7, 43) + " " + prose(8, 48),
        None,
        "too short",
    ]
    docs = odd_documents(spark, texts)

    def shingles(text):
        words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    want = {
        (d, i)
        for d, text in enumerate(texts)
        for i, item in items
        if shingles(item) and len(shingles(item) & shingles(text)) >= 0.8 * len(shingles(item))
    }
    found = decontaminate.contained_items(docs, table)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want and len(want) >= 4
    clean = decontaminate.drop_contaminated(docs, table)
    assert clean.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in clean.collect()) == ["2", "4", "5", "5", "None"]
    assert decontaminate.contained_items(no_documents(spark), table).isEmpty()
    assert decontaminate.contained_items(docs, table.limit(0)).isEmpty()


def test_search_equals_brute_force_with_ties(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 70)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 5)
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(300, 6)), 1)
    vectors[50:120] = vectors[50]  # many equal scores
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (301, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (302, [float("nan")] * 6), (303, [float("inf")] * 6), (None, [9.0] * 6), rows[7]]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    got = vector_search.top_k(table, F.col("vec_id") % 10 == 0, 5).collect()
    q = np.floor(vectors.astype(np.float32).astype(float) * 256).astype(int)
    want = []
    for i in range(0, 300, 10):
        best = sorted((-int(q[i] @ q[j]), j) for j in range(300) if j != i)[:5]
        want += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(best)]
    assert sorted(map(tuple, got)) == want
    assert vector_search.top_k(table.limit(0), F.lit(True), 5).isEmpty()


def test_items_in_scripts_without_spaces_are_found(spark):
    item = "古い船が静かな川をゆっくり下る"
    docs = odd_documents(spark, [f"昨日、{item}のを見た。", "今日は別の話をしよう。古い船。", "plain words only"])
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontaminate.contained_items(docs, items).collect()] == [(0, 1)]
