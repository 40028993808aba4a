"""Streaming jobs: any batching, restarts, same result as the batch queries."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from engagekit.operators import profiles, rollups
from engagekit.plans import jobs
from engagekit.sources.catalog import environment
from engagekit.sources.feeds import read_feed
from engagekit.streaming import jobs as streaming
from tests.helpers import sorted_rows


def _split_feed(spark, source, feed, target, parts):
    """Write ``feed`` as several files under ``target``, ordered by arrival."""
    df = read_feed(spark, source, feed)
    df.repartitionByRange(parts, "loaded_at").write.mode("overwrite").parquet(f"{target}/{feed}.parquet")


def test_streamed_rollup_equals_batch_across_batches_and_restart(spark, sf001):
    src = tempfile.mkdtemp(prefix="engagekit-stream-src-", dir="/tmp")
    wh = tempfile.mkdtemp(prefix="engagekit-stream-wh-", dir="/tmp")
    ckpt = tempfile.mkdtemp(prefix="engagekit-stream-ckpt-", dir="/tmp")
    feeds = ("card_sends", "card_impressions", "card_clicks", "purchase_events")
    for feed in feeds:
        _split_feed(spark, sf001, feed, src, 3)
    env = environment("local", wh)
    streams = {n: streaming_feed(spark, src, f) for n, f in zip(rollups.USER_COUNT_COLUMNS, feeds)}
    q = streaming.run_user_events(streams, env.processed, ckpt)
    q.awaitTermination()
    # Restart from the same checkpoint: no new files, nothing double-counted.
    streams = {n: streaming_feed(spark, src, f) for n, f in zip(rollups.USER_COUNT_COLUMNS, feeds)}
    streaming.run_user_events(streams, env.processed, ckpt).awaitTermination()
    got = sorted_rows(streaming.USER_EVENTS.current(spark, env.processed))
    assert got == sorted_rows(jobs.user_events(spark, sf001))


def streaming_feed(spark, src, feed):
    from engagekit.sources.feeds import stream_feed

    return stream_feed(spark, src, feed, max_files_per_trigger=1)


def test_streamed_reach_profile_and_dedup_equal_batch(spark, sf001):
    assert sorted_rows(jobs.streaming_campaign_reach(spark, sf001)) == sorted_rows(jobs.campaign_reach(spark, sf001))
    assert sorted_rows(jobs.streaming_send_profile(spark, sf001)) == sorted_rows(jobs.send_feed_profile(spark, sf001))
    deduped = jobs.streaming_deduplicated_impressions(spark, sf001)
    impressions = read_feed(spark, sf001, "card_impressions")
    assert deduped.count() == impressions.select("id").distinct().count()
    assert deduped.exceptAll(impressions.dropDuplicates(["id"]).select(*deduped.columns)).isEmpty()


def test_hourly_windows_do_not_depend_on_batching(spark, sf001):
    src = tempfile.mkdtemp(prefix="engagekit-stream-src-", dir="/tmp")
    _split_feed(spark, sf001, "card_impressions", src, 4)
    env = environment("local", tempfile.mkdtemp(prefix="engagekit-stream-wh-", dir="/tmp"))
    ckpt = tempfile.mkdtemp(prefix="engagekit-stream-ckpt-", dir="/tmp")
    streaming.run_hourly_impressions(streaming_feed(spark, src, "card_impressions"), env.processed, ckpt).awaitTermination()
    many = sorted_rows(streaming.HOURLY_IMPRESSIONS.current(spark, env.processed))
    one = sorted_rows(streaming.hourly_impressions_stream(read_feed(spark, sf001, "card_impressions")))
    assert many == one


def test_streamed_profile_matches_profile_operator(spark, sf001):
    sends = read_feed(spark, sf001, "card_sends")
    state = streaming.send_profile_stream(sends)
    assert tuple(streaming.profile_from_state(state).first()) == tuple(profiles.send_profile(sends).first())


def test_reach_and_profile_streams_across_batches_and_restart(spark, sf001):
    src = tempfile.mkdtemp(prefix="engagekit-stream-src-", dir="/tmp")
    for feed in ("card_sends", "card_clicks", "card_impressions"):
        _split_feed(spark, sf001, feed, src, 3)
    env = environment("local", tempfile.mkdtemp(prefix="engagekit-stream-wh-", dir="/tmp"))
    ckpt = tempfile.mkdtemp(prefix="engagekit-stream-ckpt-", dir="/tmp")
    for _ in range(2):  # the second start resumes from the checkpoint and finds nothing new
        streams = {
            "num_clicks": streaming_feed(spark, src, "card_clicks"),
            "num_impressions": streaming_feed(spark, src, "card_impressions"),
        }
        streaming.run_campaign_reach(streams, env.processed, ckpt).awaitTermination()
        streaming.run_send_profile(streaming_feed(spark, src, "card_sends"), env.processed, ckpt).awaitTermination()
    assert sorted_rows(streaming.CAMPAIGN_REACH.current(spark, env.processed)) == sorted_rows(jobs.campaign_reach(spark, sf001))
    state = streaming.SEND_PROFILE.current(spark, env.processed)
    assert tuple(streaming.profile_from_state(state).first()) == tuple(jobs.send_feed_profile(spark, sf001).first())


def test_streamed_sessions_equal_batch_sessions(spark, sf001):
    src = tempfile.mkdtemp(prefix="engagekit-stream-src-", dir="/tmp")
    _split_feed(spark, sf001, "custom_events", src, 4)
    env = environment("local", tempfile.mkdtemp(prefix="engagekit-stream-wh-", dir="/tmp"))
    ckpt = tempfile.mkdtemp(prefix="engagekit-stream-ckpt-", dir="/tmp")
    for _ in range(2):  # restart: nothing new, nothing doubled
        streaming.run_user_sessions(streaming_feed(spark, src, "custom_events"), env.processed, ckpt).awaitTermination()
    assert sorted_rows(streaming.USER_SESSIONS.current(spark, env.processed)) == sorted_rows(jobs.user_sessions(spark, sf001))


def test_a_stop_inside_a_batch_loses_nothing(spark, sf001):
    src = tempfile.mkdtemp(prefix="engagekit-stream-src-", dir="/tmp")
    for feed in ("card_sends", "card_impressions", "card_clicks", "purchase_events"):
        _split_feed(spark, sf001, feed, src, 3)
    env = environment("local", tempfile.mkdtemp(prefix="engagekit-stream-wh-", dir="/tmp"))
    ckpt = tempfile.mkdtemp(prefix="engagekit-stream-ckpt-", dir="/tmp")

    def run():
        feeds = ("card_sends", "card_impressions", "card_clicks", "purchase_events")
        streams = {n: streaming_feed(spark, src, f) for n, f in zip(rollups.USER_COUNT_COLUMNS, feeds)}
        streaming.run_user_events(streams, env.processed, ckpt).awaitTermination()

    run()
    commits = f"{ckpt}/agg_user_events/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    # As after a stop: the last batch is not committed, and part of its files are missing.
    written = [
        os.path.join(folder, f)
        for folder, _, files in os.walk(env.processed.path("agg_user_events_log"))
        for f in files
        if f"_batch={last}" in folder and f.endswith(".parquet")
    ]
    for f in [written[0], f"{commits}/{last}", f"{commits}/.{last}.crc"]:
        os.remove(f)
    run()
    assert sorted_rows(streaming.USER_EVENTS.current(spark, env.processed)) == sorted_rows(jobs.user_events(spark, sf001))


def test_empty_feeds_give_empty_tables(spark, sf001):
    src = tempfile.mkdtemp(prefix="engagekit-stream-src-", dir="/tmp")
    for feed in ("card_sends", "card_impressions", "card_clicks", "purchase_events", "custom_events"):
        read_feed(spark, sf001, feed).limit(0).write.parquet(f"{src}/{feed}.parquet")
    assert jobs.streaming_user_events(spark, src).isEmpty()
    assert jobs.streaming_campaign_reach(spark, src).isEmpty()
    assert jobs.hourly_impressions(spark, src).isEmpty()
    assert jobs.streaming_user_sessions(spark, src).isEmpty()
    assert tuple(jobs.streaming_send_profile(spark, src).first()) == (0, 0, 0)


def test_streams_replace_published_tables_and_forget_earlier_runs(spark, sf001, warehouse):
    jobs.publish_user_events(spark, sf001, warehouse=warehouse)
    jobs.streaming_user_events(spark, sf001, warehouse=warehouse)
    by_name = environment("local", warehouse).processed.read(spark, "agg_user_events")
    assert sorted_rows(by_name) == sorted_rows(jobs.user_events(spark, sf001))
    jobs.streaming_user_sessions(spark, sf001, warehouse=warehouse)
    fewer = tempfile.mkdtemp(prefix="engagekit-stream-src-", dir="/tmp")
    read_feed(spark, sf001, "custom_events").where("time % 2 = 0").write.parquet(f"{fewer}/custom_events.parquet")
    again = jobs.streaming_user_sessions(spark, fewer, warehouse=warehouse)  # with a new checkpoint
    assert sorted_rows(again) == sorted_rows(jobs.user_sessions(spark, fewer))


COUNT_FEEDS = ("card_sends", "card_impressions", "card_clicks", "purchase_events")


def _add_rows(spark, source, target, condition):
    """Append the rows of the count feeds that match ``condition`` as new files."""
    for feed in COUNT_FEEDS:
        read_feed(spark, source, feed).where(condition).repartition(2).write.mode("append").parquet(f"{target}/{feed}.parquet")


def test_restarts_with_new_rows_another_time_zone_and_a_copied_checkpoint(spark, sf001, warehouse):
    src, folder = f"{warehouse}/feeds", f"{warehouse}/checkpoint"
    _add_rows(spark, sf001, src, "time % 3 = 0")
    jobs.streaming_user_events(spark, src, warehouse=warehouse, checkpoint=folder)
    _add_rows(spark, sf001, src, "time % 3 = 1")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        jobs.streaming_user_events(spark, src, warehouse=warehouse, checkpoint=folder)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    _add_rows(spark, sf001, src, "time % 3 = 2")
    shutil.copytree(folder, f"{folder}-copy")
    found = jobs.streaming_user_events(spark, src, warehouse=warehouse, checkpoint=f"{folder}-copy")
    assert sorted_rows(found) == sorted_rows(jobs.user_events(spark, sf001))


def _files(folder):
    return sum(f.endswith(".parquet") for _, _, files in os.walk(folder) for f in files)


def test_compaction_keeps_results_and_streams_go_on(spark, sf001, warehouse):
    src, folder = f"{warehouse}/feeds", f"{warehouse}/checkpoint"
    layer = environment("local", warehouse).processed
    _add_rows(spark, sf001, src, "time % 3 = 0")
    for _ in range(2):
        _add_rows(spark, sf001, src, "time % 3 = 1 AND time % 2 = 0")
        before = sorted_rows(jobs.streaming_user_events(spark, src, warehouse=warehouse, checkpoint=folder))
    stored = _files(layer.path("agg_user_events_log"))
    # As after a stop: current rows are written, but the run that holds them has not begun.
    log, begin = streaming.USER_EVENTS, type(streaming.USER_EVENTS)._begin
    try:
        type(log)._begin = lambda *_: (_ for _ in ()).throw(InterruptedError)
        with pytest.raises(InterruptedError):
            streaming.compact(spark, layer)
    finally:
        type(log)._begin = begin
    assert sorted_rows(log.current(spark, layer)) == before
    for _ in range(2):
        streaming.compact(spark, layer)
        assert sorted_rows(log.publish(spark, layer)) == before
    assert _files(layer.path("agg_user_events_log")) < stored
    _add_rows(spark, sf001, src, "time % 3 = 2")
    after = jobs.streaming_user_events(spark, src, warehouse=warehouse, checkpoint=folder)
    assert sorted_rows(after) == sorted_rows(jobs.user_events(spark, src))


def test_an_unending_stream_publishes_its_table(spark, sf001, warehouse, monkeypatch):
    monkeypatch.setattr(streaming, "PUBLISH_EVERY", 1)
    env = environment("local", warehouse)
    streams = {n: streaming_feed(spark, sf001, f) for n, f in zip(rollups.USER_COUNT_COLUMNS, COUNT_FEEDS)}
    query = streaming.run_user_events(streams, env.processed, f"{warehouse}/checkpoint", available_now=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted_rows(env.processed.read(spark, "agg_user_events")) == sorted_rows(jobs.user_events(spark, sf001))


def test_rows_stored_apart_are_gathered_by_value(spark, warehouse):
    layer = environment("local", warehouse).processed
    log = streaming.ChangeLog("parts", "id bigint, part int", ("id",), "part")
    rows = spark.range(0, 200_000, 1, 8).selectExpr("id", "CAST(id % 20 AS int) AS part")
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(setting, "128k")  # so that several tasks write
    try:
        log.append(layer, rows, "00000000-test", 0)
    finally:
        spark.conf.unset(setting)
    folder = f"{layer.path('parts')}_log"
    assert _files(folder) < 100  # spread at random, each of 16 tasks would write 20
    assert spark.read.parquet(folder).count() == 200_000
