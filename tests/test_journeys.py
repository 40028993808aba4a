"""Shares in purchases against a chain that is walked until everybody has left it."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from engagekit.operators import journeys
from engagekit.plans import jobs
from engagekit.sources.feeds import read_feed

VIEWS = "id string, user_id string, time long, campaign_id string"


def _moves(views, purchases):
    """Steps counted user by user."""
    users = defaultdict(set)
    for r in views:
        if r["user_id"] is not None and r["campaign_id"] is not None:
            users[r["user_id"]].add((r["time"], 0, r["id"], r["campaign_id"]))
    for r in purchases:
        if r["user_id"] is not None:
            users[r["user_id"]].add((r["time"], 1, r["id"], None))
    found = Counter()
    for events in users.values():
        state = "start"
        for _, kind, _, campaign in sorted(events, key=lambda e: e[:3]):
            if kind == 0:
                found[state, campaign] += 1
                state = campaign
            elif state != "start":
                found[state, "*purchase"] += 1
                state = "start"
        if state != "start":
            found[state, "*none"] += 1
    return found


def _reached(moves, without=None):
    """The chance of a purchase, by letting everybody walk on until almost nobody is left."""
    total = Counter()
    for (origin, _), n in moves.items():
        total[origin] += n
    here, bought = {"start": 1.0}, 0.0
    while sum(here.values()) > 1e-13:
        there = Counter()
        for (origin, to), n in moves.items():
            there[to] += here.get(origin, 0) * n / total[origin]
        bought += there.pop("*purchase", 0)
        there.pop("*none", 0)
        there.pop(without, 0)
        here = there
    return bought


def _check(found, moves):
    campaigns = {to for _, to in moves if not to.startswith("*")}
    whole = _reached(moves)
    effects = {c: 1 - _reached(moves, c) / whole for c in campaigns}
    rows = {r["campaign_id"]: r for r in found}
    assert rows.keys() == campaigns
    for c, effect in effects.items():
        assert rows[c]["removal_effect"] == pytest.approx(effect, abs=2e-9)
        assert rows[c]["purchase_share"] == pytest.approx(effect / sum(effects.values()), abs=2e-9)


def test_shares_equal_a_walk_through_the_chain(spark, sf001):
    views, purchases = read_feed(spark, sf001, "card_impressions"), read_feed(spark, sf001, "purchase_events")
    _check(jobs.path_attribution(spark, sf001).collect(), _moves(views.collect(), purchases.collect()))


def test_ties_repeats_and_days(spark):
    day = 86400
    views = [("a", "u", 5, "x"), ("b", "u", 5, "y"), ("b", "u", 5, "y"), ("c", "u", 3 * day, "x"), ("d", "v", 1, "y"), ("e", None, 1, "z"), ("f", "v", 2, None)]
    bought = [("p", "u", 5), ("q", "u", 2 * day), ("r", "u", 3 * day + 1), ("s", "w", 1), ("t", None, 9)]
    views, bought = spark.createDataFrame(views, VIEWS), spark.createDataFrame(bought, "id string, user_id string, time long")
    _check(journeys.path_attribution(views, bought).collect(), _moves(views.collect(), bought.collect()))
    nobody = journeys.path_attribution(views, bought.limit(0)).collect()
    assert {tuple(r) for r in nobody} == {("x", None, None), ("y", None, None)}
    assert journeys.path_attribution(views.limit(0), bought).isEmpty()
