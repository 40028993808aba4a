"""Streaks of unseen cards: hand-made cases, brute force, and streams in any batching."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from engagekit.operators import unseen
from engagekit.plans import jobs
from engagekit.sources.catalog import environment
from engagekit.sources.feeds import read_feed, stream_feed
from engagekit.streaming import jobs as streaming
from tests.conftest import duck, rows_of_duck
from tests.helpers import sorted_rows

DAY = 86400
EVENTS = "id string, user_id string, time bigint, is_send boolean"


def _streaks(spark, rows, until=100 * DAY):
    events = unseen.by_day(spark.createDataFrame(rows, EVENTS))
    return sorted(tuple(r) for r in unseen.streaks(unseen.day_summaries(events, until)).collect())


def _sends(user, *times):
    return [(f"{user}-{i}", user, t, True) for i, t in enumerate(times)]


def test_views_count_to_the_second_and_break_streaks(spark):
    start = 10 * DAY
    apart = [start + 2 * DAY * i for i in range(5)]
    assert _streaks(spark, _sends("a", *apart)) == [("a", apart[0], apart[-1], 5)]
    view = lambda t: (None, "a", t, False)
    assert _streaks(spark, _sends("a", *apart) + [view(apart[3] + DAY)]) == [("a", apart[0], apart[2], 3)]
    assert _streaks(spark, _sends("a", *apart) + [view(apart[3])]) == [("a", apart[0], apart[2], 3)]
    after = [view(apart[3] + DAY + 1), view(apart[3] - 1)]  # the second one answers no send either
    assert _streaks(spark, _sends("a", *apart) + after) == [("a", apart[0], apart[-1], 5)]
    assert _streaks(spark, _sends("a", *apart), until=apart[2]) == [("a", apart[0], apart[2], 3)]
    assert _streaks(spark, _sends("a", *apart), until=apart[2] - 1) == []


def test_repeated_rows_null_users_and_sends_of_one_second(spark):
    rows = _sends("a", 5, 5, 5) + _sends("b", 7, 8) + _sends(None, 1, 2, 3) + [("x", "c", None, True)]
    assert _streaks(spark, rows * 2) == [("a", 5, 5, 3)]
    assert _streaks(spark, []) == []


def test_a_days_events_are_sorted_once(spark):
    """Each further sort of a stage holds all of a task's events in memory beside the first."""
    events = unseen.by_day(spark.createDataFrame(_sends("a", 1, 2, 3), EVENTS))
    plan = unseen.day_summaries(events, DAY)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("- Sort [") == 1


def _brute_force(rows, until):
    found = []
    for user in sorted({r[1] for r in rows}):
        views = [t for _, u, t, is_send in rows if u == user and not is_send]
        run = []
        for t in [*sorted(t for _, u, t, is_send in rows if u == user and is_send and t <= until), None]:
            if t is not None and not any(t <= v <= t + DAY for v in views):
                run.append(t)
                continue
            if len(run) >= unseen.MIN_CARDS:
                found.append((user, run[0], run[-1], len(run)))
            run = []
    return found


def test_equals_brute_force(spark):
    draw = random.Random(3)
    rows = []
    for user in "abcdefgh":
        rows += _sends(user, *[draw.randrange(-5 * DAY, 20 * DAY) // 3600 * 3600 for _ in range(60)])
        rows += [(None, user, draw.randrange(-5 * DAY, 20 * DAY) // 3600 * 3600, False) for _ in range(8)]
    want = _brute_force(rows, 15 * DAY)
    assert len(want) > 10
    assert _streaks(spark, rows, 15 * DAY) == want


def _at_once(sends, views):
    columns = ["id", "user_id", "time", "loaded_at"]
    events = sends.select(*columns, F.lit(True).alias("is_send")).union(views.select(*columns, F.lit(False)))
    until = events.agg(F.max(F.unix_seconds("loaded_at"))).first()[0] - DAY
    return unseen.streaks(unseen.day_summaries(unseen.by_day(events), until))


def test_alerts_follow_the_stream_through_batches_restarts_and_compaction(spark, sf001, warehouse):
    src, layer = f"{warehouse}/feeds", environment("local", warehouse).processed
    parts = {"card_sends": ["time % 3 = 0", "time % 3 = 1", "time % 3 = 2"], "card_impressions": ["time % 2 = 0", "false", "time % 2 = 1"]}
    for step in range(3):  # views arrive before and after the sends they answer
        for feed, conditions in parts.items():
            rows = read_feed(spark, sf001, feed).where(conditions[step])
            rows.repartitionByRange(2, "loaded_at").write.mode("append").parquet(f"{src}/{feed}.parquet")
        streams = [stream_feed(spark, src, feed, max_files_per_trigger=1) for feed in parts]
        streaming.run_unseen_card_alerts(*streams, layer, f"{warehouse}/checkpoint").awaitTermination()
        log = streaming.UNSEEN_CARD_ALERTS
        so_far = sorted_rows(log.result(log.current(spark, layer)))
        assert so_far == sorted_rows(_at_once(*[read_feed(spark, src, feed) for feed in parts]))
        if step == 1:
            streaming.compact(spark, layer)
    want = rows_of_duck(duck(sf001).sql(unseen.UNSEEN_CARD_ALERTS_SQL))
    assert len(want) > 0 and so_far == sorted(want, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_sends_fall_due_without_new_rows_of_their_user(spark, warehouse):
    src = f"{warehouse}/feeds"
    feed = "id string, user_id string, time bigint, loaded_at timestamp"

    def add(name, rows):
        rows = spark.createDataFrame(rows, "id string, user_id string, time bigint, at bigint")
        rows.selectExpr("id", "user_id", "time", "timestamp_seconds(at) AS loaded_at").write.mode("append").parquet(f"{src}/{name}.parquet")

    add("card_sends", [(f"s{i}", "a", DAY + i, DAY + i) for i in range(4)])
    spark.createDataFrame([], feed).write.parquet(f"{src}/card_impressions.parquet")
    run = lambda: sorted_rows(jobs.unseen_card_alerts(spark, src, warehouse=warehouse, checkpoint=f"{warehouse}/checkpoint"))
    assert run() == []
    add("card_impressions", [("v0", None, 5, 2 * DAY + 2)])
    assert run() == [("a", DAY, DAY + 2, 3)]
    add("card_impressions", [("v1", "b", 5, 2 * DAY + 3)])
    assert run() == [("a", DAY, DAY + 3, 4)]
    add("card_impressions", [("v2", "a", DAY + 1, 3 * DAY)])  # a late view takes the alert back
    assert run() == []
