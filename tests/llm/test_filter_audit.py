"""The contractions against filters that really run one after another."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from engagekit.llm import filter_audit, jobs
from tests.llm.samples import no_documents, odd_documents, prose

TESTS = {
    "A": lambda t: len(_words(t)) < 200,
    "B": lambda t: 100 * len(set(_words(t))) < 50 * len(_words(t)),
    "C": lambda t: 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
    "D": lambda t: re.search(r"[#$%&*|]", t) is not None,
}


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def _one_after_another(rows, labels):
    """(part, order, step) -> measures, for rows (id, text, part)."""
    rows = [(i, t or "", p or "") for i, t, p in rows]
    order_of = lambda i: (i is None, i or 0)
    fails = [
        {f for f, test in TESTS.items() if test(t)} | ({"E"} if any(t == u and order_of(j) < order_of(i) for j, u, _ in rows) else set())
        for i, t, _ in rows
    ]
    out, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {p for *_, p in rows}:
            left = [k for k, r in enumerate(rows) if r[2] == part]
            everyone = left
            for step, f in enumerate(order, 1):
                gone, left = [k for k in left if f in fails[k]], [k for k in left if f not in fails[k]]
                shapley[part, f] += len(gone)
                lost = [labels.get(rows[k][0], (0, 0)) for k in gone]
                all_failing = [k for k in everyone if f in fails[k]]
                out[part, order, step] = (
                    len(left), len(gone), len(all_failing) - len(gone), sum(fails[k] == {f} for k in everyone),
                    sum(q == 1 for q, _ in lost), sum(t == 1 for _, t in lost),
                )
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def _rows(df):
    return {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in df.collect()}


def test_odd_documents(spark):
    texts = [None, "", "A* b", "A* b", prose(1, 300), prose(1, 300), "LOUD words " * 150, "again " * 400 + "|", "é" * 30 + "\x1c\x85 a"]
    docs = odd_documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 3 > 0, F.concat(F.lit("p"), F.col("doc_id") % 3)))
    labels = spark.createDataFrame([(2, 1, 0), (3, 0, 1), (3, 1, None), (6, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit(filter_audit.patterns(filter_audit.judge(docs), labels))
    rows = [(r["doc_id"], r["text"], r["lang"]) for r in docs.collect()]
    assert _rows(found) == _one_after_another(rows, {2: (1, 0), 3: (1, 1), 6: (0, 1)})


def test_documents_of_a_folder(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet").collect() for t in ("documents", "labels"))
    known = {r["doc_id"]: (r["quality"], r["toxic"]) for r in labels}
    assert _rows(jobs.filter_interactions(spark, sf001)) == _one_after_another([(r["doc_id"], r["text"], r["lang"]) for r in docs], known)


def test_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.patterns(filter_audit.judge(no_documents(spark)), labels)).isEmpty()
