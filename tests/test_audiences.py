"""Segments, sequences, rolling reach and erasure against direct computations on small feeds."""

from __future__ import annotations

import itertools
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from engagekit.operators import delays, journeys, segments
from engagekit.operators.rollups import USER_COUNT_COLUMNS
from engagekit.plans import erasure, incremental, jobs, refresh, rolling
from engagekit.sources.catalog import environment
from engagekit.sources.feeds import CARD_CLICKS, FEEDS, RAW_TABLES, read_feed, read_feeds, stream_feed
from engagekit.streaming import jobs as streaming
from tests.conftest import sf_dir
from tests.helpers import sorted_rows

COUNTS = "user_id string, " + ", ".join(f"{c} bigint" for c in USER_COUNT_COLUMNS)


def _loose(points, parts):
    """Summed squared distances to the parts' centres."""
    return sum(((points[parts == p] - points[parts == p].mean(axis=0)) ** 2).sum() for p in set(parts))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segments_are_tight_and_in_order(spark, folder):
    counts = {r["user_id"]: [r[c] for c in USER_COUNT_COLUMNS] for r in jobs.user_events_zero_filled(spark, sf_dir(folder)).collect()}
    counts.pop(None, None)
    found = {r["user_id"]: r["segment"] for r in jobs.user_segments(spark, sf_dir(folder)).collect()}
    assert found.keys() == counts.keys() and set(found.values()) == {1, 2, 3, 4, 5, 6}
    users = sorted(counts, key=lambda u: (sum(counts[u]), u.encode()))
    points, parts = np.log1p([counts[u] for u in users]), np.array([found[u] for u in users])
    centres = np.array([points[parts == p].mean(axis=0) for p in range(1, 7)])
    nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1) + 1
    assert (nearest == parts).mean() >= 0.99
    plain = np.concatenate([np.full(len(part), i) for i, part in enumerate(np.array_split(np.arange(len(users)), 6))])
    assert _loose(points, parts) <= _loose(points, plain)
    totals = np.array([sum(counts[u]) for u in users])
    means = [totals[parts == p].mean() for p in range(1, 7)]
    assert means == sorted(means)
    assert len({(tuple(counts[u]), found[u]) for u in users}) == len({tuple(c) for c in counts.values()})


def test_segments_of_few_or_equal_users(spark):
    def found(rows):
        return {r["user_id"]: r["segment"] for r in segments.user_segments(spark.createDataFrame(rows, COUNTS)).collect()}

    assert found([]) == {}
    assert found([("a", 9, 0, 0, 0), ("b", 1, 0, 0, 0), ("c", 1, 0, 0, 0)]) == {"a": 2, "b": 1, "c": 1}
    # Almost everybody is alike, so the equal parts that the search starts from share their centres.
    alike = [(f"u{i:03}", 1, 0, 0, 0) for i in range(200)] + [(f"v{i}", 2 + i, i, 0, 0) for i in range(7)]
    segment = found(alike)
    assert set(segment.values()) == {1, 2, 3, 4, 5, 6} and {segment[f"u{i:03}"] for i in range(200)} == {1}


def follows(met, order):
    return all(c in met for c in order) and all(met[a] < met[b] for a, b in itertools.pairwise(order))


def test_sequences_equal_enumeration(spark, sf001):
    rows = [("u", 1, "x"), ("u", 2, "y"), ("u", 2, "z"), ("u", 5, "x"), ("v", 1, "x"), ("v", 3, "y"), ("w", 1, "y"), ("w", 2, "x"), (None, 1, "x"), ("w", 3, None)]
    made_up = spark.createDataFrame(rows + rows[:2], "user_id string, time bigint, campaign_id string")
    for views, percent in ((made_up, 1), (made_up, 67), (read_feed(spark, sf001, "card_impressions"), 3)):
        first = defaultdict(dict)
        for r in views.collect():
            if r["user_id"] is not None and r["campaign_id"] is not None:
                met = first[r["user_id"]]
                met[r["campaign_id"]] = min(r["time"], met.get(r["campaign_id"], r["time"]))
        want, level, campaigns = {}, [()], sorted({c for met in first.values() for c in met})
        while level:
            longer = {s + (c,): sum(follows(met, s + (c,)) for met in first.values()) for s in level for c in campaigns if c not in s}
            longer = {s: n for s, n in longer.items() if n * 100 >= percent * len(first)}
            want |= {s: n for s, n in longer.items() if len(s) > 1}
            level = list(longer)
        got = {tuple(r["sequence"]): r["users"] for r in journeys.campaign_sequences(views, percent).collect()}
        assert got == want
    assert journeys.campaign_sequences(made_up.limit(0)).isEmpty()


def test_rolling_reach_goes_on_from_stored_days(spark, sf01, warehouse):
    env, views = environment("local", warehouse), read_feed(spark, sf01, "card_impressions")
    early = views.where(F.col("loaded_at") < F.lit(datetime(2026, 5, 1, tzinfo=timezone.utc)))
    for rows in (early, views, views):
        rolling.add_daily_viewers(spark, rows, env.processed)
    got = {(r["campaign_id"], r["day"]): r["viewers"] for r in rolling.rolling_reach(env.processed.read(spark, rolling.DAILY_VIEWERS)).collect()}
    daily = defaultdict(set)
    for r in views.where("user_id IS NOT NULL AND campaign_id IS NOT NULL").select("campaign_id", "user_id", F.expr("date_from_unix_date(cast(floor(time / 86400) AS int))").alias("day")).distinct().collect():
        daily[r["campaign_id"], r["day"]].add(r["user_id"])
    assert got.keys() == daily.keys()
    for (campaign, day), estimate in got.items():
        exact = len(set().union(*[daily.get((campaign, day - timedelta(d)), set()) for d in range(28)]))
        assert abs(estimate - exact) <= max(1, 0.05 * exact)


def test_erased_users_stay_away(spark, sf001, warehouse):
    env, feeds = environment("local", warehouse), read_feeds(spark, sf001, FEEDS)
    incremental.land_new_rows(spark, {f: df.where("loaded_at < '2026-05-01'") for f, df in feeds.items()}, env.raw)
    users = feeds[CARD_CLICKS].select("user_id").where("user_id IS NOT NULL").distinct().orderBy("user_id").limit(5)
    gone = {r["user_id"] for r in users.collect()}

    def contents():
        tables = [env.raw.read(spark, t) for t in RAW_TABLES.values()] + [env.processed.read(spark, t) for t in refresh.PROCESSED_TABLES]
        assert not any(gone & {r["user_id"] for r in df.select("user_id").distinct().collect()} for df in tables if "user_id" in df.columns)
        return [sorted_rows(df) for df in tables]

    refresh.erase_users(spark, feeds, users, env)
    after = contents()
    refresh.erase_users(spark, feeds, users, env)
    assert contents() == after
    refresh.full_refresh(spark, feeds, env)
    incremental.land_new_rows(spark, feeds, env.raw)
    jobs.publish_user_events(spark, sf001, warehouse=warehouse)
    jobs.publish_campaign_popularity(spark, sf001, warehouse=warehouse)
    assert contents() == after


def test_anonymous_rows_of_erased_users_go(spark, warehouse):
    raw = environment("local", warehouse).raw
    rows = [("a", "x"), ("a", None), (None, "x"), (None, "y"), (None, None), ("b", "x"), ("A", "x"), ("b", "y")]
    feeds = {"one": spark.createDataFrame(rows, "user_id string, external_user_id string")}
    erasure.remember(spark, feeds, spark.createDataFrame([("a",), (None,)], "user_id string"), raw)
    # The second feed does not show the customer id beside the user, but it is remembered.
    left = erasure.without_erased(spark, {"two": feeds["one"].where("user_id IS NULL OR user_id <> 'a'")}, raw)["two"]
    assert sorted_rows(left) == sorted_rows(spark.createDataFrame(rows[3:], "user_id string, external_user_id string"))


def test_click_delays_do_not_depend_on_batches(spark, sf001, warehouse):
    env, root = environment("local", warehouse), f"{warehouse}/streamed"
    views, clicks = read_feed(spark, sf001, "card_impressions"), read_feed(spark, sf001, "card_clicks")

    def read_all():
        streams = [stream_feed(spark, root, f, max_files_per_trigger=1) for f in ("card_impressions", "card_clicks")]
        streaming.run_click_delays(*streams, env.processed, f"{warehouse}/checkpoint").awaitTermination()

    # The clicks come first; most of their views only after a restart.
    clicks.repartition(2).write.parquet(f"{root}/card_clicks.parquet")
    views.limit(100).write.parquet(f"{root}/card_impressions.parquet")
    read_all()
    views.repartition(2).write.mode("append").parquet(f"{root}/card_impressions.parquet")
    read_all()
    want = sorted_rows(delays.click_delay(delays.card_events(views, clicks)))
    assert sorted_rows(streaming.CLICK_DELAYS.publish(spark, env.processed)) == want
