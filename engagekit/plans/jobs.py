"""Runnable jobs: each takes a session and the folder holding the feeds.

Every job reads the feeds it needs from ``source_dir`` (one Parquet dataset
per feed) and returns a DataFrame. Jobs that write tables take an optional
``warehouse`` folder; when it is omitted they write below a new folder in
the session's shared checkpoint location, so that repeated runs never
replace files under a DataFrame returned earlier.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.config import fresh_dir
from engagekit.operators import activity, attribution, audiences, history, identity, journeys, prediction, profiles, quality, rollups, scoring, segments, sessions
from engagekit.operators import extract as ex
from engagekit.plans import anonymous, cleaning, erasure, marks, refresh, rolling
from engagekit.streaming import jobs as streaming
from engagekit.sources import catalog
from engagekit.sources.feeds import (
    CAMPAIGNS,
    CARD_CLICKS,
    CARD_FEEDS,
    CARD_IMPRESSIONS,
    CARD_SENDS,
    COUNTED_FEEDS,
    CUSTOM_EVENTS,
    FEEDS,
    PLATFORM_FEEDS,
    PROPERTIES_FEEDS,
    PURCHASE_EVENTS,
    read_feed,
    read_feeds,
    register_feeds,
    stream_feed,
)


def _warehouse(spark: SparkSession, warehouse: str | None) -> str:
    return warehouse or fresh_dir(spark, "warehouse")


def _env(spark: SparkSession, env: str, warehouse: str | None) -> catalog.Environment:
    return catalog.environment(env, _warehouse(spark, warehouse))


# ---- scans and projections -------------------------------------------------


def table_scan(spark: SparkSession, source_dir: str, name: str = CARD_SENDS) -> DataFrame:
    """A whole feed, read by name as stored."""
    register_feeds(spark, source_dir, [name])
    return spark.table(name)


# Equivalent SQL (DuckDB dialect) for the whole-table scan, arrival times as UTC timestamps.
TABLE_SCAN_SQL = "SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at) FROM card_sends"


def extract_sends(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.extract_sends(read_feed(spark, source_dir, CARD_SENDS))


def extract_impressions(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.extract_impressions(read_feed(spark, source_dir, CARD_IMPRESSIONS))


def extract_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.extract_clicks(read_feed(spark, source_dir, CARD_CLICKS))


def extract_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.extract_purchases(read_feed(spark, source_dir, PURCHASE_EVENTS))


def extract_behaviors(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.extract_behaviors(read_feed(spark, source_dir, CUSTOM_EVENTS))


def attributed_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.attributed(extract_clicks(spark, source_dir))


def attributed_impressions(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.attributed(extract_impressions(spark, source_dir))


# ---- per-user and per-campaign counts ---------------------------------------


def _count_job(spark, source_dir, feed, name) -> DataFrame:
    return rollups.count_by(read_feed(spark, source_dir, feed), "user_id", name)


def sends_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return _count_job(spark, source_dir, CARD_SENDS, "number_sends")


def impressions_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return _count_job(spark, source_dir, CARD_IMPRESSIONS, "number_impressions")


def clicks_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return _count_job(spark, source_dir, CARD_CLICKS, "number_clicks")


def purchases_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return _count_job(spark, source_dir, PURCHASE_EVENTS, "number_purchases")


def campaign_clickers(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.distinct_by(read_feed(spark, source_dir, CARD_CLICKS), "campaign_id", "user_id", "num_clicks")


def campaign_viewers(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.distinct_by(
        read_feed(spark, source_dir, CARD_IMPRESSIONS), "campaign_id", "user_id", "num_impressions"
    )


def user_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per user (and per feed's NULL-user group) with four counts."""
    feeds = read_feeds(spark, source_dir, COUNTED_FEEDS)
    return rollups.user_events(*[feeds[f] for f in COUNTED_FEEDS])


def user_events_zero_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.zero_filled(user_events(spark, source_dir), rollups.USER_COUNT_COLUMNS)


def campaign_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.campaign_reach(read_feed(spark, source_dir, CARD_CLICKS), read_feed(spark, source_dir, CARD_IMPRESSIONS))


def popularity_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.popularity(campaign_reach(spark, source_dir))


def popularity_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.bounds(popularity_score(spark, source_dir), "popularity")


def popularity_scaled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores scaled to 1..100; NULL everywhere when the range is degenerate."""
    return scoring.min_max_scale(popularity_score(spark, source_dir), "popularity")


def top_campaigns(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    scaled = popularity_scaled(spark, source_dir).where(F.col("scaled_popularity").isNotNull())
    ranked = scoring.top_ranked(scaled, "popularity", n)
    return ranked.select("campaign_id", "popularity", "scaled_popularity", "rank")


# ---- profiles ----------------------------------------------------------------


def send_feed_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.send_profile(read_feed(spark, source_dir, CARD_SENDS))


def user_events_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.user_table_profile(user_events(spark, source_dir))


def approx_send_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.send_profile(read_feed(spark, source_dir, CARD_SENDS), approximate=True)


# ---- tables and refreshes -------------------------------------------------------


def land_raw_events(spark: SparkSession, source_dir: str, env: str = "local", warehouse: str | None = None) -> DataFrame:
    e = _env(spark, env, warehouse)
    return refresh.land_raw_events(spark, read_feeds(spark, source_dir), e.raw)


def user_events_refresh(
    spark: SparkSession, source_dir: str, env: str = "local", warehouse: str | None = None
) -> DataFrame:
    e = _env(spark, env, warehouse)
    return refresh.refresh_user_events(spark, read_feeds(spark, source_dir), e.raw, e.processed)


def publish_user_events(
    spark: SparkSession, source_dir: str, env: str = "local", warehouse: str | None = None
) -> DataFrame:
    """Replace agg_user_events with the rollup of the source feeds, without erased users."""
    e = _env(spark, env, warehouse)
    feeds = erasure.without_erased(spark, read_feeds(spark, source_dir, COUNTED_FEEDS), e.raw)
    e.processed.overwrite(spark, rollups.user_events(*[feeds[f] for f in COUNTED_FEEDS]), refresh.AGG_USER_EVENTS)
    return e.processed.read(spark, refresh.AGG_USER_EVENTS)


def campaign_popularity_refresh(
    spark: SparkSession, source_dir: str, env: str = "local", warehouse: str | None = None
) -> DataFrame:
    """Land clicks and impressions, then score and publish from the landed copy."""
    e = _env(spark, env, warehouse)
    feeds = {f: read_feed(spark, source_dir, f) for f in (CARD_CLICKS, CARD_IMPRESSIONS)}
    marks.replace_raw(spark, e.raw, feeds, ex.extract)
    return refresh.refresh_campaign_popularity(spark, e.raw, e.processed)


def publish_campaign_popularity(
    spark: SparkSession, source_dir: str, env: str = "local", warehouse: str | None = None
) -> DataFrame:
    """Replace campaign_popularity with the scores of the source feeds, without erased users."""
    e = _env(spark, env, warehouse)
    feeds = erasure.without_erased(spark, read_feeds(spark, source_dir, (CARD_CLICKS, CARD_IMPRESSIONS)), e.raw)
    return refresh.publish_campaign_popularity(spark, feeds[CARD_CLICKS], feeds[CARD_IMPRESSIONS], e.processed)


def full_refresh(spark: SparkSession, source_dir: str, env: str = "local", warehouse: str | None = None) -> DataFrame:
    e = _env(spark, env, warehouse)
    return refresh.full_refresh(spark, read_feeds(spark, source_dir), e)


def environment_tables(
    spark: SparkSession, source_dir: str, env: str = "local", warehouse: str | None = None
) -> DataFrame:
    e = _env(spark, env, warehouse)  # rejects an unknown name before any read
    return refresh.environment_tables(spark, read_feeds(spark, source_dir), e)


def table_overwrite(
    spark: SparkSession, source_dir: str, table: str = "card_extract", warehouse: str | None = None
) -> DataFrame:
    """Write the impression extract to a table, replace it with the click extract, read it back."""
    layer = catalog.Layer("engagekit_scratch", f"{_warehouse(spark, warehouse)}/engagekit_scratch")
    layer.overwrite(spark, extract_impressions(spark, source_dir), table)
    layer.overwrite(spark, extract_clicks(spark, source_dir), table)
    return layer.read(spark, table)


def feed_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per feed and required column: is it present?"""
    return quality.schema_report(spark, read_feeds(spark, source_dir, FEEDS))


# ---- engagement analytics ---------------------------------------------------------


def _feeds(spark, source_dir, names):
    return read_feeds(spark, source_dir, names)


def deduplicated_user_events(spark: SparkSession, source_dir: str) -> DataFrame:
    f = _feeds(spark, source_dir, COUNTED_FEEDS)
    return activity.deduplicated_user_events(*[f[n] for n in COUNTED_FEEDS])


def campaign_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    f = _feeds(spark, source_dir, CARD_FEEDS)
    return activity.campaign_funnel(*[f[n] for n in CARD_FEEDS])


def card_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    f = _feeds(spark, source_dir, CARD_FEEDS)
    return activity.card_engagement(*[f[n] for n in CARD_FEEDS])


def campaign_popularity_named(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scaled popularity with the catalogue name; the catalogue join is left to AQE's size checks."""
    scaled = popularity_scaled(spark, source_dir)
    names = read_feed(spark, source_dir, CAMPAIGNS).select("campaign_id", "campaign_name")
    return scaled.join(names, "campaign_id", "left").select(
        "campaign_id", "campaign_name", "popularity", "scaled_popularity"
    )


def one_sided_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.one_sided_campaigns(campaign_reach(spark, source_dir))


def users_sent_never_viewed(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.users_sent_never_viewed(
        read_feed(spark, source_dir, CARD_SENDS), read_feed(spark, source_dir, CARD_IMPRESSIONS)
    )


def user_first_last_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.user_first_last_seen(_feeds(spark, source_dir, FEEDS))


def weekly_user_events(spark: SparkSession, source_dir: str) -> DataFrame:
    f = _feeds(spark, source_dir, COUNTED_FEEDS)
    return activity.weekly_user_events(*[f[n] for n in COUNTED_FEEDS])


def purchase_revenue_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.purchase_revenue_by_product(read_feed(spark, source_dir, PURCHASE_EVENTS))


def purchase_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.purchase_attribution(
        read_feed(spark, source_dir, PURCHASE_EVENTS), read_feed(spark, source_dir, CARD_CLICKS)
    )


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.daily_active_users(_feeds(spark, source_dir, FEEDS))


def user_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.user_churn(_feeds(spark, source_dir, FEEDS))


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.daily_active_users(_feeds(spark, source_dir, FEEDS), approximate=True)


def custom_event_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.custom_event_daily_counts(read_feed(spark, source_dir, CUSTOM_EVENTS))


def heavy_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.heavy_users(_feeds(spark, source_dir, FEEDS))


def shared_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.shared_keys(list(_feeds(spark, source_dir, FEEDS).values()), "device_id")


def shared_ad_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.shared_keys([read_feed(spark, source_dir, CUSTOM_EVENTS)], "ad_id")


def device_user_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.device_user_clusters(list(_feeds(spark, source_dir, FEEDS).values()))


def platform_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.platform_counts(_feeds(spark, source_dir, PLATFORM_FEEDS))


def user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessions.user_sessions(read_feed(spark, source_dir, CUSTOM_EVENTS))


def approx_campaign_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.approx_reach(
        {
            "num_clicks": read_feed(spark, source_dir, CARD_CLICKS),
            "num_impressions": read_feed(spark, source_dir, CARD_IMPRESSIONS),
        }
    )


def approx_click_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.approx_quantiles(user_events(spark, source_dir), "number_clicks")


# ---- data quality --------------------------------------------------------------------


def invalid_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.invalid_properties(_feeds(spark, source_dir, PROPERTIES_FEEDS))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_arrivals(_feeds(spark, source_dir, FEEDS))


def arrivals_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.arrivals_per_hour(_feeds(spark, source_dir, FEEDS))


def campaign_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.name_variants(_feeds(spark, source_dir, CARD_FEEDS), read_feed(spark, source_dir, CAMPAIGNS))


def deduplicate_feeds(spark: SparkSession, source_dir: str, env: str = "local", warehouse: str | None = None) -> DataFrame:
    e = _env(spark, env, warehouse)
    return cleaning.deduplicate_feeds(spark, _feeds(spark, source_dir, FEEDS), e.raw)


def quarantine_bad_events(
    spark: SparkSession, source_dir: str, env: str = "local", warehouse: str | None = None
) -> DataFrame:
    e = _env(spark, env, warehouse)
    return cleaning.quarantine_and_land(spark, _feeds(spark, source_dir, FEEDS), e.raw)


# ---- streaming -------------------------------------------------------------------------


def _stream_checkpoint(spark: SparkSession, checkpoint: str | None) -> str:
    return checkpoint or fresh_dir(spark, "streams")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_user_events(
    spark: SparkSession,
    source_dir: str,
    env: str = "local",
    warehouse: str | None = None,
    checkpoint: str | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Stream the four count feeds into agg_user_events; return the table once caught up."""
    e = _env(spark, env, warehouse)
    streams = {
        name: stream_feed(spark, source_dir, feed) for name, feed in zip(rollups.USER_COUNT_COLUMNS, COUNTED_FEEDS)
    }
    _run(streaming.run_user_events(streams, e.processed, _stream_checkpoint(spark, checkpoint), available_now=available_now))
    return streaming.USER_EVENTS.publish(spark, e.processed)


def streaming_campaign_reach(
    spark: SparkSession,
    source_dir: str,
    env: str = "local",
    warehouse: str | None = None,
    checkpoint: str | None = None,
    available_now: bool = True,
) -> DataFrame:
    e = _env(spark, env, warehouse)
    streams = {
        "num_clicks": stream_feed(spark, source_dir, CARD_CLICKS),
        "num_impressions": stream_feed(spark, source_dir, CARD_IMPRESSIONS),
    }
    _run(streaming.run_campaign_reach(streams, e.processed, _stream_checkpoint(spark, checkpoint), available_now=available_now))
    return streaming.CAMPAIGN_REACH.publish(spark, e.processed)


def streaming_send_profile(
    spark: SparkSession,
    source_dir: str,
    env: str = "local",
    warehouse: str | None = None,
    checkpoint: str | None = None,
    available_now: bool = True,
) -> DataFrame:
    e = _env(spark, env, warehouse)
    sends = stream_feed(spark, source_dir, CARD_SENDS)
    _run(streaming.run_send_profile(sends, e.processed, _stream_checkpoint(spark, checkpoint), available_now=available_now))
    return streaming.SEND_PROFILE.publish(spark, e.processed)


def streaming_deduplicated_impressions(
    spark: SparkSession,
    source_dir: str,
    env: str = "local",
    warehouse: str | None = None,
    checkpoint: str | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Land card impressions from a stream, each event id once; return the landed rows."""
    e = _env(spark, env, warehouse)
    table = "card_impressions_dedup"
    stream = stream_feed(spark, source_dir, CARD_IMPRESSIONS)
    _run(
        streaming.run_deduplicated_landing(
            spark, stream, e.raw, _stream_checkpoint(spark, checkpoint), table, available_now=available_now
        )
    )
    e.raw.register(spark, table)
    return e.raw.read(spark, table)


def hourly_impressions(
    spark: SparkSession,
    source_dir: str,
    env: str = "local",
    warehouse: str | None = None,
    checkpoint: str | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Hourly impressions and viewers per campaign, kept by a stream over the impression feed."""
    e = _env(spark, env, warehouse)
    stream = stream_feed(spark, source_dir, CARD_IMPRESSIONS)
    _run(
        streaming.run_hourly_impressions(
            stream, e.processed, _stream_checkpoint(spark, checkpoint), available_now=available_now
        )
    )
    return streaming.HOURLY_IMPRESSIONS.publish(spark, e.processed)


def streaming_user_sessions(
    spark: SparkSession,
    source_dir: str,
    env: str = "local",
    warehouse: str | None = None,
    checkpoint: str | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Sessions of custom events kept by a stream; equal to ``user_sessions`` once caught up."""
    e = _env(spark, env, warehouse)
    stream = stream_feed(spark, source_dir, CUSTOM_EVENTS)
    _run(streaming.run_user_sessions(stream, e.processed, _stream_checkpoint(spark, checkpoint), available_now=available_now))
    return streaming.USER_SESSIONS.publish(spark, e.processed)


def streamed_click_delay(
    spark: SparkSession,
    source_dir: str,
    env: str = "local",
    warehouse: str | None = None,
    checkpoint: str | None = None,
    available_now: bool = True,
) -> DataFrame:
    """The card view behind each click and the seconds between them, kept by a stream over both feeds."""
    e = _env(spark, env, warehouse)
    views, clicks = stream_feed(spark, source_dir, CARD_IMPRESSIONS), stream_feed(spark, source_dir, CARD_CLICKS)
    _run(streaming.run_click_delays(views, clicks, e.processed, _stream_checkpoint(spark, checkpoint), available_now=available_now))
    return streaming.CLICK_DELAYS.publish(spark, e.processed)


def unseen_card_alerts(
    spark: SparkSession,
    source_dir: str,
    env: str = "local",
    warehouse: str | None = None,
    checkpoint: str | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Users sent three or more cards in a row without looking at any, kept by a stream over both feeds."""
    e = _env(spark, env, warehouse)
    sends, views = stream_feed(spark, source_dir, CARD_SENDS), stream_feed(spark, source_dir, CARD_IMPRESSIONS)
    _run(streaming.run_unseen_card_alerts(sends, views, e.processed, _stream_checkpoint(spark, checkpoint), available_now=available_now))
    return streaming.UNSEEN_CARD_ALERTS.publish(spark, e.processed)


# ---- further engagement reports ------------------------------------------------------------


def variation_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign and message variation: distinct users sent, shown and clicking."""
    f = _feeds(spark, source_dir, CARD_FEEDS)
    return activity.variation_engagement(*[f[n] for n in CARD_FEEDS])


def campaign_window_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct clickers and viewers per campaign within its catalogue delivery window."""
    return activity.campaign_window_reach(
        read_feed(spark, source_dir, CARD_CLICKS),
        read_feed(spark, source_dir, CARD_IMPRESSIONS),
        read_feed(spark, source_dir, CAMPAIGNS),
    )


def workspace_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign popularity scaled 1..100 within each owning workspace."""
    return activity.workspace_popularity(popularity_score(spark, source_dir), read_feed(spark, source_dir, CAMPAIGNS))


def campaign_audience_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users that every two campaigns share, to find campaigns that compete for one audience."""
    return audiences.audience_overlap(read_feed(spark, source_dir, CARD_IMPRESSIONS))


def campaign_popularity_history(
    spark: SparkSession, source_dir: str, env: str = "local", warehouse: str | None = None
) -> DataFrame:
    """Replace campaign_popularity_history: each week's popularity scores and their change."""
    e, table = _env(spark, env, warehouse), "campaign_popularity_history"
    clicks, impressions = read_feed(spark, source_dir, CARD_CLICKS), read_feed(spark, source_dir, CARD_IMPRESSIONS)
    e.processed.overwrite(spark, history.popularity_history(clicks, impressions), table)
    return e.processed.read(spark, table)


def assign_anonymous_events(
    spark: SparkSession, source_dir: str, env: str = "local", warehouse: str | None = None
) -> DataFrame:
    """Write the feeds with anonymous events given to the users that their ids point to."""
    e = _env(spark, env, warehouse)
    return anonymous.assign_anonymous_events(spark, _feeds(spark, source_dir, FEEDS), e.raw)


def click_prediction(
    spark: SparkSession, source_dir: str, cut: datetime = datetime(2026, 6, 1, tzinfo=timezone.utc)
) -> DataFrame:
    """Chance of a click for the users and campaigns that first met at or after ``cut``, to target cards."""
    return prediction.click_probability(
        read_feed(spark, source_dir, CARD_IMPRESSIONS), read_feed(spark, source_dir, CARD_CLICKS), cut
    )


def click_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """The share of a campaign's viewers who have still not clicked some hours later, to time a card's expiry."""
    return journeys.click_survival(read_feed(spark, source_dir, CARD_IMPRESSIONS), read_feed(spark, source_dir, CARD_CLICKS))


def variation_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether a message variation gets more clicks than a campaign's others, to pick a winner."""
    return journeys.variation_uplift(read_feed(spark, source_dir, CARD_IMPRESSIONS), read_feed(spark, source_dir, CARD_CLICKS))


def path_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each campaign's share in leading users to purchases, judged over whole journeys instead of the last click."""
    return journeys.path_attribution(read_feed(spark, source_dir, CARD_IMPRESSIONS), read_feed(spark, source_dir, PURCHASE_EVENTS))


def campaign_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequent orders in which users meet campaigns, to plan which campaign should follow which."""
    return journeys.campaign_sequences(read_feed(spark, source_dir, CARD_IMPRESSIONS))


def user_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users in six segments of similar engagement, so that cards can be targeted at each."""
    return segments.user_segments(user_events_zero_filled(spark, source_dir).where(F.col("user_id").isNotNull()))


def rolling_campaign_reach(
    spark: SparkSession, source_dir: str, env: str = "local", warehouse: str | None = None
) -> DataFrame:
    """Estimated viewers of each campaign over the last 28 days, for every day, to see reach grow and fade."""
    e = _env(spark, env, warehouse)
    rolling.add_daily_viewers(spark, read_feed(spark, source_dir, CARD_IMPRESSIONS), e.processed)
    return rolling.rolling_reach(e.processed.read(spark, rolling.DAILY_VIEWERS))
