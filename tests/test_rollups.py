"""Per-user rollup and campaign scoring on hand-worked cases."""

from __future__ import annotations

import pytest

from engagekit.operators import profiles, rollups, scoring
from engagekit.plans import refresh
from engagekit.sources.catalog import Layer
from tests.helpers import CARD, PURCHASES, SENDS_SOURCE, card_rows, pair_rows, sorted_rows


def _feeds(spark, sends, impressions, clicks, purchases):
    return (
        spark.createDataFrame(card_rows(sends), CARD),
        spark.createDataFrame(card_rows(impressions), CARD),
        spark.createDataFrame(card_rows(clicks), CARD),
        spark.createDataFrame([(u, 1, "p", "{}") for u in purchases], PURCHASES),
    )


def test_gaps_duplicates_and_null_users(spark):
    feeds = _feeds(spark, ["a", "a", None, None], ["a", "b", None], ["b", "b", "b", "c"], ["d"])
    got = sorted_rows(rollups.user_events(*feeds))
    assert got == sorted(
        [
            ("a", 2, 1, None, None),
            ("b", None, 1, 3, None),
            ("c", None, None, 1, None),
            ("d", None, None, None, 1),
            (None, 2, None, None, None),
            (None, None, 1, None, None),
        ],
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )
    prof = profiles.user_table_profile(rollups.user_events(*feeds)).first()
    assert tuple(prof) == (6, 4, 3, 1)


def test_fused_rollup_equals_join_form(spark):
    feeds = _feeds(spark, ["a", "a", None, None, "x "], ["a", "b", None, "X"], ["b", "b", "b", "c"], ["d", None])
    names = rollups.USER_COUNT_COLUMNS
    joined = rollups.outer_merge([rollups.count_by(f, "user_id", n) for f, n in zip(feeds, names)], "user_id")
    assert sorted_rows(rollups.user_events(*feeds)) == sorted_rows(joined.select("user_id", *names))


def test_every_row_of_a_busy_user_counts(spark):
    sends = spark.createDataFrame(card_rows(["busy"] * 7 + ["calm"]), CARD)
    viewed, clicked = (spark.createDataFrame(card_rows(u), CARD) for u in (["busy", "calm"], ["calm"]))
    bought = spark.createDataFrame([("busy", 5, "lamp", None), ("busy", 5, "lamp", None)], PURCHASES)
    rollup = rollups.user_events(sends, viewed, clicked, bought)
    assert sorted_rows(rollup) == [("busy", 7, 1, None, 2), ("calm", 1, 1, 1, None)]
    assert tuple(profiles.user_table_profile(rollup).first()) == (2, 2, 1, 1)


def _popularity_case(spark):
    clicks = spark.createDataFrame(
        pair_rows([("c1", "a"), ("c1", "a"), ("c1", "b"), ("c2", "a"), ("c3", "a"), ("c5", None), (None, "a")]), CARD
    )
    impressions = spark.createDataFrame(
        pair_rows([("c1", "a"), ("c1", "b"), ("c1", "c"), ("c2", "a"), ("c2", "b"), ("c4", "a"), ("c5", "a"), (None, "b")]),
        CARD,
    )
    return clicks, impressions


def test_distinct_users_and_one_sided_campaigns(spark):
    clicks, impressions = _popularity_case(spark)
    scored = scoring.min_max_scale(scoring.popularity(rollups.campaign_reach(clicks, impressions)))
    got = {r["campaign_id"]: tuple(r)[1:] for r in scored.collect()}
    assert got == {
        "c1": (2, 3, 7, 100.0),
        "c2": (1, 2, 4, 50.5),
        "c3": (1, None, None, None),
        "c4": (None, 1, None, None),
        "c5": (0, 1, 1, 1.0),
    }


def test_duplicated_events_leave_popularity_unchanged(spark):
    clicks, impressions = _popularity_case(spark)
    once = sorted_rows(scoring.popularity(rollups.campaign_reach(clicks, impressions)))
    twice = sorted_rows(scoring.popularity(rollups.campaign_reach(clicks.union(clicks), impressions.union(impressions))))
    assert once == twice


def test_send_profile_counts_nulls_as_rows_only(spark):
    sends = spark.createDataFrame(
        [(u, 1, "k", "c", d) for u, d in [("a", "d1"), ("a", "d2"), ("b", "d1"), ("b", None), (None, "d3")]], SENDS_SOURCE
    )
    assert tuple(profiles.send_profile(sends).first()) == (5, 2, 3)


def test_empty_feeds(spark):
    empty = spark.createDataFrame([], CARD)
    empty_p = spark.createDataFrame([], PURCHASES)
    assert rollups.user_events(empty, empty, empty, empty_p).count() == 0
    assert rollups.campaign_reach(empty, empty).count() == 0
    assert tuple(profiles.send_profile(spark.createDataFrame([], SENDS_SOURCE)).first()) == (0, 0, 0)
    assert tuple(profiles.user_table_profile(rollups.user_events(empty, empty, empty, empty_p)).first()) == (0, 0, None, None)
    assert tuple(scoring.bounds(scoring.popularity(rollups.campaign_reach(empty, empty))).first()) == (None, None)


def test_degenerate_range_scales_to_null_and_refresh_keeps_old_table(spark, warehouse):
    clicks, impressions = _popularity_case(spark)
    layer = Layer("engagekit_test_processed", f"{warehouse}/processed")
    refresh.publish_campaign_popularity(spark, clicks, impressions, layer)
    before = sorted_rows(layer.read(spark, refresh.CAMPAIGN_POPULARITY))
    # Every campaign scores 3: one clicker and one viewer each.
    flat_clicks = spark.createDataFrame(pair_rows([("c1", "a"), ("c2", "b")]), CARD)
    flat_views = spark.createDataFrame(pair_rows([("c1", "a"), ("c2", "b")]), CARD)
    scaled = scoring.min_max_scale(scoring.popularity(rollups.campaign_reach(flat_clicks, flat_views)))
    assert [r["scaled_popularity"] for r in scaled.collect()] == [None, None]
    with pytest.raises(scoring.DegenerateRangeError):
        refresh.publish_campaign_popularity(spark, flat_clicks, flat_views, layer, require_range=True)
    # One-sided only: no campaign has a score at all.
    with pytest.raises(scoring.DegenerateRangeError):
        refresh.publish_campaign_popularity(spark, flat_clicks, spark.createDataFrame([], CARD), layer, require_range=True)
    assert sorted_rows(layer.read(spark, refresh.CAMPAIGN_POPULARITY)) == before


def test_top_ranked_keeps_ties_at_the_cut(spark):
    df = spark.createDataFrame([(f"c{i}", p) for i, p in enumerate([9, 9, 8, 7, 7, 7, 1])], "campaign_id string, popularity bigint")
    got = {r["campaign_id"]: r["rank"] for r in scoring.top_ranked(df, "popularity", 4).collect()}
    assert got == {"c0": 1, "c1": 1, "c2": 3, "c3": 4, "c4": 4, "c5": 4}
