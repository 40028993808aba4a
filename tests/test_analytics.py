"""Analytics without a SQL form: checked by brute force or against exact values."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from engagekit.functions.columns import is_json_object_text
from engagekit.operators import activity, identity
from engagekit.plans import jobs
from engagekit.sources.feeds import FEEDS
from tests.conftest import duck


def _brute_clusters(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for user, device in pairs:
        a, b = find(("u", user)), find(("d", device))
        if a != b:
            parent[a] = b
    groups = {}
    for user, _ in pairs:
        groups.setdefault(find(("u", user)), set()).add(user)
    return {u: (min(g), len(g)) for g in groups.values() for u in g}


def test_clusters_on_a_chain_and_a_hub(spark):
    # A long chain needs several rounds; a hub device joins many users.
    pairs = [(f"u{i:02d}", f"d{i}") for i in range(12)] + [(f"u{i + 1:02d}", f"d{i}") for i in range(11)]
    pairs += [(f"h{i}", "hub") for i in range(6)] + [("solo", "own")]
    df = spark.createDataFrame(pairs, "user_id string, device_id string")
    got = {r["user_id"]: (r["cluster_id"], r["cluster_size"]) for r in identity.device_user_clusters([df]).collect()}
    assert got == _brute_clusters(pairs)


def test_clusters_match_brute_force_on_feeds(spark, sf001):
    con = duck(sf001)
    pairs = con.sql(
        " UNION ".join(
            f"SELECT DISTINCT user_id, device_id FROM {f} WHERE user_id IS NOT NULL AND device_id IS NOT NULL" for f in FEEDS
        )
    ).fetchall()
    got = {r["user_id"]: (r["cluster_id"], r["cluster_size"]) for r in jobs.device_user_clusters(spark, sf001).collect()}
    assert got == _brute_clusters(pairs)


def test_name_variants_match_python_case_folding(spark, sf01):
    con = duck(sf01)
    seen = con.sql(
        " UNION ".join(
            f"SELECT DISTINCT campaign_id, campaign_name FROM {f} WHERE campaign_id IS NOT NULL AND campaign_name IS NOT NULL"
            for f in ("card_sends", "card_impressions", "card_clicks")
        )
    ).df()
    catalogue = dict(con.sql("SELECT campaign_id, campaign_name FROM campaigns").fetchall())

    def norm(s):
        return s.strip().casefold()

    want = {}
    for cid, g in seen.groupby("campaign_id"):
        normals = {norm(n) for n in g["campaign_name"]}
        match = None if cid not in catalogue else all(n == norm(catalogue[cid]) for n in normals)
        want[cid] = (g["campaign_name"].nunique(), len(normals), match)
    got = {r[0]: tuple(r[1:]) for r in jobs.campaign_name_variants(spark, sf01).collect()}
    assert got == want


def test_case_folding_is_full(spark):
    df = spark.createDataFrame([("c", "Größe "), ("c", "GRÖSSE"), ("c", "grösse")], "campaign_id string, campaign_name string")
    cat = spark.createDataFrame([("c", " grösse")], "campaign_id string, campaign_name string")
    from engagekit.operators.quality import name_variants

    assert tuple(name_variants({"f": df}, cat).first()) == ("c", 3, 1, True)


def test_strict_json_validation():
    assert is_json_object_text("{}") and is_json_object_text(' {"a": [1, {"b": null}]} ')
    # Made-up malformed texts: truncation, trailing data, non-JSON literals.
    for bad in ['{"a": 1', '{"a": 1} x', "[1]", "", None, '{"a": NaN}', '{"a": "\t"}', "{'a': 1}"]:
        assert not is_json_object_text(bad), bad


def test_approximate_counts_stay_within_bounds(spark, sf01):
    exact = {r[0]: tuple(r[1:]) for r in jobs.campaign_reach(spark, sf01).collect()}
    approx = {r[0]: tuple(r[1:]) for r in jobs.approx_campaign_reach(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for k, (ec, ei) in exact.items():
        for e, a in zip((ec, ei), approx[k]):
            if e is None or e == 0:
                assert a == e
            else:
                assert abs(a - e) <= (1 if e < 50 else 0.02 * e)
    e = jobs.send_feed_profile(spark, sf01).first()
    a = jobs.approx_send_profile(spark, sf01).first()
    assert a[0] == e[0] and all(abs(x - y) <= 0.02 * y for x, y in zip(a[1:], e[1:]))
    dau = {r[0]: r[1] for r in jobs.daily_active_users(spark, sf01).collect()}
    adau = {r[0]: r[1] for r in jobs.approx_daily_active_users(spark, sf01).collect()}
    assert dau.keys() == adau.keys()
    assert all(abs(adau[d] - n) <= (1 if n < 50 else 0.02 * n) for d, n in dau.items())


def test_click_quantiles_within_rank_tolerance(spark, sf01):
    clicks = sorted(r[0] for r in jobs.user_events(spark, sf01).where("number_clicks IS NOT NULL").select("number_clicks").collect())
    n = len(clicks)
    row = jobs.approx_click_quantiles(spark, sf01).first()
    for q, v in zip((0.5, 0.9, 0.99), row):
        target = math.ceil(q * n)
        positions = [i + 1 for i, c in enumerate(clicks) if c == v]
        assert any(abs(p - target) <= 0.01 * n for p in positions)


def test_heavy_users_threshold_is_strict(spark):
    rows = [("a", i) for i in range(2)] + [(f"u{i}", i) for i in range(198)]
    df = spark.createDataFrame(rows, "user_id string, time bigint")
    # 'a' holds exactly 1% of 200 rows: not heavy.
    assert activity.heavy_users({"f": df}).count() == 0
    df2 = df.union(spark.createDataFrame([("a", 0)], "user_id string, time bigint"))
    assert [r["user_id"] for r in activity.heavy_users({"f": df2}).collect()] == ["a"]


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 3)), min_size=0, max_size=30),
)
def test_rollup_counts_sum_to_feed_rows(spark, events):
    from engagekit.operators.rollups import USER_COUNT_COLUMNS, user_events
    from tests.helpers import CARD, PURCHASES

    frames = []
    for k in range(4):
        users = [u for u, f in events if f == k]
        schema = PURCHASES if k == 3 else CARD
        frames.append(spark.createDataFrame([(u, 1, "x", "y") for u in users], schema))
    out = user_events(*frames).toPandas()
    for k, name in enumerate(USER_COUNT_COLUMNS):
        assert int(out[name].fillna(0).sum()) == sum(1 for _, f in events if f == k)
        assert not (out[name] == 0).any()
    null_rows = out[out["user_id"].isna()]
    assert len(null_rows) == len({f for u, f in events if u is None})


def test_sessions_cross_day_boundaries_and_gap_is_inclusive(spark):
    from engagekit.operators.sessions import user_sessions

    day = 86400 * 20000
    rows = [
        ("e1", "u", day - 1000),  # before midnight
        ("e2", "u", day + 700),  # 1700 s later, after midnight: same session
        ("e3", "u", day + 2500),  # exactly 1800 s later: same session
        ("e3", "u", day + 2500),  # repeated delivery
        ("e4", "u", day + 4301),  # 1801 s later: new session
        ("e5", "v", day + 10),
        ("e6", None, day + 20),
    ]
    df = spark.createDataFrame(rows, "id string, user_id string, time bigint")
    got = sorted(tuple(r) for r in user_sessions(df).collect())
    assert got == [("u", day - 1000, day + 2500, 3), ("u", day + 4301, day + 4301, 1), ("v", day + 10, day + 10, 1)]
