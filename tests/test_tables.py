"""Table writes: replacement, reruns, environments, validation before writing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from engagekit.operators.extract import extract
from engagekit.operators.quality import with_reasons
from engagekit.plans import compare, incremental, jobs, marks, refresh
from engagekit.sources import catalog
from engagekit.sources.feeds import FEEDS, MissingColumnsError, read_feeds
from tests.helpers import CARD, card_rows, sorted_rows


def test_overwrite_replaces_whole_table_and_works_from_a_new_session(spark, warehouse):
    layer = catalog.Layer("engagekit_test_overwrite", f"{warehouse}/layer")
    layer.overwrite(spark, spark.createDataFrame(card_rows(["a", "b", "c"]), CARD), "t")
    layer.overwrite(spark, spark.createDataFrame(card_rows(["x", "x"]), CARD), "t")
    assert sorted(r["user_id"] for r in layer.read(spark, "t").collect()) == ["x", "x"]
    other = spark.newSession()
    layer.overwrite(other, other.createDataFrame(card_rows(["y"]), CARD), "t")
    assert [r["user_id"] for r in layer.read(other, "t").collect()] == ["y"]


def test_table_registered_by_path_when_catalog_lacks_it(spark, warehouse):
    layer = catalog.Layer("engagekit_test_register", f"{warehouse}/layer")
    layer.overwrite(spark, spark.createDataFrame(card_rows(["a"]), CARD), "t")
    layer.drop(spark, "t")
    assert [r["user_id"] for r in layer.read(spark, "t").collect()] == ["a"]


def test_rerun_gives_identical_tables(spark, sf001, warehouse):
    env = catalog.environment("local", warehouse)
    feeds = read_feeds(spark, sf001)
    refresh.full_refresh(spark, feeds, env)
    first = {t: sorted_rows(env.raw.read(spark, t)) for t in ("user_sends", "user_clicks")}
    first_agg = sorted_rows(env.processed.read(spark, refresh.AGG_USER_EVENTS))
    refresh.full_refresh(spark, feeds, env)
    assert {t: sorted_rows(env.raw.read(spark, t)) for t in first} == first
    assert sorted_rows(env.processed.read(spark, refresh.AGG_USER_EVENTS)) == first_agg
    checks = refresh.verify_refresh(spark, feeds, env).collect()
    assert len(checks) == 7 and all(r["content_matches"] for r in checks)


def test_environments_are_separate(spark, sf001, warehouse):
    dev = jobs.environment_tables(spark, sf001, "local", warehouse).collect()
    assert {r["environment"] for r in dev} == {"local"}
    prod = catalog.environment("production", warehouse)
    assert not os.path.exists(prod.raw.location)
    dev_env = catalog.environment("local", warehouse)
    before = sorted_rows(dev_env.processed.read(spark, refresh.AGG_USER_EVENTS))
    jobs.environment_tables(spark, sf001, "production", warehouse)
    assert sorted_rows(dev_env.processed.read(spark, refresh.AGG_USER_EVENTS)) == before
    assert os.path.exists(prod.raw.location)


def test_unknown_environment_is_rejected(spark, sf001, warehouse):
    with pytest.raises(catalog.UnknownEnvironmentError):
        jobs.full_refresh(spark, sf001, "staging", warehouse)


def test_missing_column_stops_before_any_write(spark, sf001, warehouse):
    env = catalog.environment("local", warehouse)
    feeds = read_feeds(spark, sf001)
    feeds["custom_events"] = feeds["custom_events"].drop("ad_id")
    with pytest.raises(MissingColumnsError):
        refresh.full_refresh(spark, feeds, env)
    assert not os.path.exists(env.raw.location)
    report = jobs.quality.schema_report(spark, feeds).collect()
    assert len(report) == 21
    assert [(r["feed"], r["column_name"]) for r in report if not r["present"]] == [("custom_events", "ad_id")]


def test_schema_check_matches_names_without_case(spark, sf001):
    feeds = read_feeds(spark, sf001)
    feeds["card_sends"] = feeds["card_sends"].withColumnRenamed("device_id", "DEVICE_ID")
    assert all(r["present"] for r in jobs.quality.schema_report(spark, feeds).collect())


def test_land_raw_events_replaces_rather_than_appends(spark, sf001, warehouse):
    a = {r["table_name"]: r["row_count"] for r in jobs.land_raw_events(spark, sf001, warehouse=warehouse).collect()}
    b = {r["table_name"]: r["row_count"] for r in jobs.land_raw_events(spark, sf001, warehouse=warehouse).collect()}
    feeds = read_feeds(spark, sf001)
    assert a == b == {refresh.RAW_TABLES[f]: feeds[f].count() for f in FEEDS}


def test_incremental_landing_equals_one_full_landing(spark, sf001, warehouse):
    env = catalog.environment("local", warehouse)
    feeds = read_feeds(spark, sf001)
    limits = ["2026-04-01", "2026-05-15", "2026-05-16"]
    for limit in limits:
        cut = {n: df.where(F.col("loaded_at") < F.lit(limit).cast("timestamp")) for n, df in feeds.items()}
        incremental.land_new_rows(spark, cut, env.raw)
    incremental.land_new_rows(spark, feeds, env.raw)
    incremental.land_new_rows(spark, feeds, env.raw)  # nothing new: changes nothing
    for feed in FEEDS:
        got = env.raw.read(spark, refresh.RAW_TABLES[feed])
        want = extract(feeds[feed], feed)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_merge_adds_counts_and_inserts_users(spark, warehouse):
    from engagekit.operators.rollups import user_events
    from tests.helpers import PURCHASES

    layer = catalog.Layer("engagekit_test_merge", f"{warehouse}/processed")
    empty_p = spark.createDataFrame([], PURCHASES)
    early = [spark.createDataFrame(card_rows(u), CARD) for u in (["a", None], ["a"], [])] + [empty_p]
    late = [spark.createDataFrame(card_rows(u), CARD) for u in (["a", "b", None], [None], ["a"])] + [
        spark.createDataFrame([("b", 1, "p", "{}")], PURCHASES)
    ]
    layer.overwrite(spark, user_events(*early), refresh.AGG_USER_EVENTS)
    merged = incremental.merge_user_events(spark, dict(zip("wxyz", late)), layer)
    whole = user_events(*[e.unionByName(l) for e, l in zip(early, late)])
    assert sorted_rows(merged) == sorted_rows(whole)
    again = incremental.merge_user_events(spark, dict(zip("wxyz", late)), layer)
    assert sorted_rows(again) == sorted_rows(whole)


def test_merged_table_is_right_by_name_after_merges_stops_and_refreshes(spark, sf001, warehouse):
    processed, feeds = catalog.environment("local", warehouse).processed, read_feeds(spark, sf001, refresh.COUNTED_FEEDS)
    part = lambda k: {n: df.where(F.col("time") % 3 == k) for n, df in feeds.items()}
    by_name = lambda: sorted_rows(processed.read(spark, refresh.AGG_USER_EVENTS))
    whole = sorted_rows(jobs.user_events(spark, sf001))
    processed.overwrite(spark, refresh.user_events(*part(0).values()), refresh.AGG_USER_EVENTS)
    incremental.merge_user_events(spark, part(1), processed)
    # As after a stop: the second merge is stored, but the table is replaced in part.
    incremental.merge_user_events(spark, part(2), processed)
    processed.overwrite(spark, processed.read(spark, refresh.AGG_USER_EVENTS).limit(3).checkpoint(), refresh.AGG_USER_EVENTS, keep_parts=True)
    incremental.merge_user_events(spark, part(2), processed)
    assert by_name() == whole
    # A table published anew is where the next merge starts.
    processed.overwrite(spark, refresh.user_events(*part(0).values()), refresh.AGG_USER_EVENTS)
    incremental.merge_user_events(spark, {n: df.where(F.col("time") % 3 > 0) for n, df in feeds.items()}, processed)
    assert by_name() == whole


def test_incremental_retry_after_lost_mark_lands_rows_once(spark, sf001, warehouse):
    env = catalog.environment("local", warehouse)
    feeds = read_feeds(spark, sf001)
    cut = {n: df.where(F.col("loaded_at") < F.lit("2026-05-01").cast("timestamp")) for n, df in feeds.items()}
    incremental.land_new_rows(spark, cut, env.raw)
    marks_before = marks.read_marks(spark, env.raw)
    incremental.land_new_rows(spark, feeds, env.raw)
    # The run's rows were written but its marks were lost: put the old marks back.
    marks.write_marks(spark, env.raw, marks_before)
    incremental.land_new_rows(spark, feeds, env.raw)
    for feed in FEEDS:
        got = env.raw.read(spark, refresh.RAW_TABLES[feed])
        want = extract(feeds[feed], feed)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_compare_rows_is_a_multiset_comparison(spark):
    a = spark.createDataFrame(card_rows(["a", None, "b"]), CARD)
    assert tuple(refresh.compare_rows(a, a.orderBy("time")).first()) == (3, True)
    assert tuple(refresh.compare_rows(a.unionByName(a.limit(1)), a).first()) == (4, False)
    assert tuple(refresh.compare_rows(a.where("user_id IS NOT NULL"), a).first()) == (2, False)
    empty = spark.createDataFrame([], CARD)
    assert tuple(refresh.compare_rows(empty, empty).first()) == (0, True)


def _each_source_row_once(spark, feeds, raw):
    for feed in FEEDS:
        got, want = raw.read(spark, refresh.RAW_TABLES[feed]), extract(feeds[feed], feed)
        assert tuple(refresh.compare_rows(got, want).first()) == (feeds[feed].count(), True)


@pytest.mark.parametrize("order", ["full, new", "part, full, new", "part, clean, full, new", "part, scores, new", "scores, part, new"])
def test_full_and_incremental_landing_agree_in_any_order(spark, sf001, warehouse, order):
    env = catalog.environment("local", warehouse)
    feeds = read_feeds(spark, sf001)
    for step in order.split(", "):
        if step == "part":
            cut = {n: df.where(F.col("loaded_at") < F.lit("2026-05-01").cast("timestamp")) for n, df in feeds.items()}
            incremental.land_new_rows(spark, cut, env.raw)
        elif step == "full":
            refresh.land_raw_events(spark, feeds, env.raw)
        elif step == "scores":
            jobs.campaign_popularity_refresh(spark, sf001, warehouse=warehouse)
        elif step == "clean":
            jobs.quarantine_bad_events(spark, sf001, warehouse=warehouse)
        else:
            incremental.land_new_rows(spark, feeds, env.raw)
    _each_source_row_once(spark, feeds, env.raw)


def test_landing_again_after_a_full_landing_stopped(spark, sf001, warehouse):
    env = catalog.environment("local", warehouse)
    feeds = read_feeds(spark, sf001)
    refresh.land_raw_events(spark, feeds, env.raw)
    # As after a stop: the marks are gone, and one table is replaced in part.
    marks.write_marks(spark, env.raw, {})
    env.raw.overwrite(spark, extract(feeds["card_clicks"].limit(3), "card_clicks"), "user_clicks")
    incremental.land_new_rows(spark, feeds, env.raw)
    _each_source_row_once(spark, feeds, env.raw)


def test_refresh_completes_one_that_stopped(spark, sf001, warehouse):
    env = catalog.environment("local", warehouse)
    feeds = read_feeds(spark, sf001)
    env.raw.overwrite(spark, extract(feeds["card_sends"].limit(5), "card_sends"), "user_sends")
    env.processed.overwrite(spark, spark.createDataFrame([("old",)], "user_id string"), refresh.AGG_USER_EVENTS)
    refresh.full_refresh(spark, feeds, env)
    assert all(r["content_matches"] for r in refresh.verify_refresh(spark, feeds, env).collect())


def test_cleaning_jobs_write_the_rows_they_report(spark, sf001, warehouse):
    raw = catalog.environment("local", warehouse).raw
    report = {(r["feed"], r["reason"]): r["rows"] for r in jobs.quarantine_bad_events(spark, sf001, warehouse=warehouse).collect()}
    jobs.deduplicate_feeds(spark, sf001, warehouse=warehouse)
    for feed, df in read_feeds(spark, sf001).items():
        flagged = with_reasons(df, feed)
        clean, bad = flagged.where(F.size("reasons") == 0), flagged.where(F.size("reasons") > 0)
        assert refresh.compare_rows(raw.read(spark, refresh.RAW_TABLES[feed]), extract(clean, feed)).first()["content_matches"]
        assert refresh.compare_rows(raw.read(spark, f"{feed}_quarantine"), bad).first()["content_matches"]
        assert report.get((feed, "clean"), 0) == clean.count()
        assert refresh.compare_rows(raw.read(spark, f"{feed}_dedup"), df.distinct()).first()["content_matches"]


def test_popularity_is_published_without_scores_but_not_refreshed(spark, sf001, warehouse):
    processed = catalog.environment("local", warehouse).processed
    nobody = [read_feeds(spark, sf001)[f].withColumn("user_id", F.lit(None).cast("string")) for f in ("card_clicks", "card_impressions")]
    published = refresh.publish_campaign_popularity(spark, *nobody, processed)
    assert published.count() > 0 and published.where("scaled_popularity IS NOT NULL").isEmpty()


def test_environments_are_compared_row_by_row(spark, warehouse):
    ours = spark.createDataFrame([(1, None), (1, None), (2, 0.5), (3, 0.1)], "a long, b double")
    theirs = spark.createDataFrame([(3, 0.1), (1, None), (4, None), (4, None)], "a long, b double")
    different = sorted(tuple(r) for r in compare.differing_rows(ours, theirs).fillna(-1.0).collect())
    assert different == [(1, -1.0, "development", 1), (2, 0.5, "development", 1), (4, -1.0, "production", 2)]


def test_comparing_environments_reports_every_table(spark, sf001, warehouse):
    feeds = read_feeds(spark, sf001)
    ours, theirs = catalog.environment("local", warehouse), catalog.environment("production", warehouse)
    refresh.full_refresh(spark, feeds, ours)
    refresh.full_refresh(spark, feeds | {"card_sends": feeds["card_sends"].where("user_id IS NOT NULL")}, theirs)
    report = catalog.Layer("engagekit_test_report", f"{warehouse}/report")
    found = {r["table_name"]: tuple(r)[2:] for r in compare.compare_environments(spark, ours, theirs, report).collect()}
    sends = feeds["card_sends"]
    anonymous = sends.where("user_id IS NULL").count()
    assert found.pop("user_sends") == (sends.count() - anonymous, anonymous, 0) and anonymous > 0
    assert found.pop(refresh.AGG_USER_EVENTS)[1:] == (1, 0)
    assert len(found) == 5 and all(same > 0 and more == fewer == 0 for same, more, fewer in found.values())


def test_assigned_feeds_keep_every_row(spark, sf001, warehouse):
    jobs.assign_anonymous_events(spark, sf001, warehouse=warehouse)
    raw = catalog.environment("local", warehouse).raw
    for feed, df in read_feeds(spark, sf001).items():
        written = raw.read(spark, f"{feed}_assigned")
        assert written.columns == df.columns
        assert refresh.compare_rows(written.drop("user_id"), df.drop("user_id")).first()["content_matches"]
        known = df.where("user_id IS NOT NULL")
        assert known.exceptAll(written).isEmpty() and written.where("user_id IS NULL").count() <= df.count() - known.count()
