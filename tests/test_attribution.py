"""Purchase attribution against a brute-force search over every click."""

from __future__ import annotations

import random

from engagekit.operators.attribution import WEEK_SECONDS, attributed_purchases, purchase_attribution

PURCHASE = "id string, user_id string, time bigint, price double"
CLICK = "user_id string, time bigint, campaign_id string"


def _brute(purchases, clicks):
    seen = {}
    for pid, user, t, price in purchases:
        if user is not None:
            seen.setdefault(pid, (user, t, price))
    out = {}
    for pid, (user, t, price) in seen.items():
        cands = [(ct, c) for u, ct, c in clicks if u == user and c is not None and ct <= t and t - ct <= WEEK_SECONDS]
        if cands:
            latest = max(ct for ct, _ in cands)
            out[pid] = (min(c for ct, c in cands if ct == latest), price)
    agg = {}
    for campaign, price in out.values():
        n, rev = agg.get(campaign, (0, None))
        agg[campaign] = (n + 1, rev if price is None else (price if rev is None else rev + price))
    return out, agg


def test_boundaries_and_ties(spark):
    t = 2_000_000_000
    clicks = [
        ("u", t - WEEK_SECONDS, "c_old"),  # exactly seven days before: counts
        ("u", t - WEEK_SECONDS - 1, "c_older"),  # one second too early
        ("v", t, "c_b"),  # same second as the purchase: counts
        ("v", t, "c_a"),  # tie in that second: least campaign wins
        ("w", t + 1, "c_late"),  # after the purchase: ignored
        ("x", t - 10, None),  # no campaign: ignored
        (None, t - 5, "c_anon"),
    ]
    purchases = [
        ("p1", "u", t, 5.0),
        ("p1", "u", t, 5.0),  # repeated delivery
        ("p2", "v", t, None),
        ("p3", "w", t, 1.0),
        ("p4", "x", t, 2.0),
        ("p5", None, t, 3.0),
    ]
    pdf = spark.createDataFrame(purchases, PURCHASE)
    cdf = spark.createDataFrame(clicks, CLICK)
    got = {r["id"]: r["campaign_id"] for r in attributed_purchases(pdf, cdf).collect()}
    assert got == {"p1": "c_old", "p2": "c_a"}
    agg = {r[0]: (r[1], r[2]) for r in purchase_attribution(pdf, cdf).collect()}
    assert agg == {"c_old": (1, 5.0), "c_a": (1, None)}


def test_hot_user_over_many_days_matches_brute_force(spark):
    rng = random.Random(7)
    base = 1_780_000_000
    clicks, purchases = [], []
    for i in range(1500):
        user = "hot" if i % 3 == 0 else f"u{rng.randrange(40)}"
        clicks.append((user, base + rng.randrange(40 * 86400), f"c{rng.randrange(12)}"))
    for i in range(600):
        user = "hot" if i % 3 == 0 else f"u{rng.randrange(40)}"
        purchases.append((f"p{i}", user, base + rng.randrange(45 * 86400), float(rng.randrange(1, 50))))
    pdf = spark.createDataFrame(purchases, PURCHASE)
    cdf = spark.createDataFrame(clicks, CLICK)
    want_rows, want_agg = _brute(purchases, clicks)
    got_rows = {r["id"]: (r["campaign_id"], r["price"]) for r in attributed_purchases(pdf, cdf).collect()}
    assert got_rows == want_rows
    got_agg = {r[0]: (r[1], r[2]) for r in purchase_attribution(pdf, cdf).collect()}
    assert got_agg.keys() == want_agg.keys()
    for k, (n, rev) in want_agg.items():
        assert got_agg[k][0] == n and abs(got_agg[k][1] - rev) < 1e-6
