"""Property tests on small generated feeds (users, campaigns and times are made up)."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from engagekit.operators import rollups, sessions
from engagekit.plans import incremental
from tests.helpers import CARD, PURCHASES, sorted_rows

USERS = st.sampled_from(["a", "b", "B", "c ", None])
CAMPAIGNS = st.sampled_from(["c1", "c2", "c3", None])


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.tuples(CAMPAIGNS, USERS), max_size=25),
    st.lists(st.tuples(CAMPAIGNS, USERS), max_size=25),
)
def test_fused_reach_equals_join_form(spark, clicks, views):
    c = spark.createDataFrame([(u, 1, "k", k) for k, u in clicks], CARD)
    v = spark.createDataFrame([(u, 1, "k", k) for k, u in views], CARD)
    fused = rollups.campaign_reach(c, v)
    joined = rollups.outer_merge(
        [
            rollups.distinct_by(c, "campaign_id", "user_id", "num_clicks"),
            rollups.distinct_by(v, "campaign_id", "user_id", "num_impressions"),
        ],
        "campaign_id",
    )
    assert sorted_rows(fused) == sorted_rows(joined.select("campaign_id", "num_clicks", "num_impressions"))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(USERS, st.integers(0, 3), st.booleans()), max_size=30))
def test_merging_late_rows_equals_rollup_of_all_rows(spark, events):
    def frames(late):
        out = []
        for k in range(4):
            rows = [(u, 1, "x", "y") for u, f, is_late in events if f == k and is_late == late]
            out.append(spark.createDataFrame(rows, PURCHASES if k == 3 else CARD))
        return out

    early, late = frames(False), frames(True)
    merged = incremental.merge_counts(rollups.user_events(*early), rollups.user_events(*late))
    whole = rollups.user_events(*[a.unionByName(b) for a, b in zip(early, late)])
    assert sorted_rows(merged) == sorted_rows(whole)


def _brute_sessions(rows, gap):
    out = []
    by_user = {}
    for i, u, t in rows:
        if u is not None:
            by_user.setdefault(u, {})[i] = t
    for u, events in by_user.items():
        times = sorted(events.items(), key=lambda kv: kv[1])
        start = prev = times[0][1]
        n = 0
        for _, t in times:
            if t - prev > gap:
                out.append((u, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((u, start, prev, n))
    return sorted(out)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["u", "v", None]), st.integers(-2000, 2000)), max_size=30))
def test_sessions_equal_brute_force(spark, events):
    midnight = 86400 * 20000
    rows = [(f"e{i}", u, midnight + t) for i, (u, t) in enumerate(events)]
    rows += rows[:3]  # repeated deliveries
    df = spark.createDataFrame(rows, "id string, user_id string, time bigint")
    got = sorted(tuple(r) for r in sessions.user_sessions(df, 600).collect())
    assert got == _brute_sessions(rows, 600)
