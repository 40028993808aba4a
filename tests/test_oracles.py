"""Each query against its equivalent SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from engagekit.operators import activity, attribution, audiences, delays, extract, history, journeys, profiles, quality, rollups, scoring, sessions, unseen
from engagekit.plans import anonymous, cleaning, jobs, refresh
from engagekit.streaming import jobs as streaming
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    ("extract_sends", jobs.extract_sends, extract.EXTRACT_SENDS_SQL),
    ("extract_impressions", jobs.extract_impressions, extract.EXTRACT_IMPRESSIONS_SQL),
    ("extract_clicks", jobs.extract_clicks, extract.EXTRACT_CLICKS_SQL),
    ("extract_purchases", jobs.extract_purchases, extract.EXTRACT_PURCHASES_SQL),
    ("extract_behaviors", jobs.extract_behaviors, extract.EXTRACT_BEHAVIORS_SQL),
    ("attributed_clicks", jobs.attributed_clicks, extract.ATTRIBUTED_CLICKS_SQL),
    ("attributed_impressions", jobs.attributed_impressions, extract.ATTRIBUTED_IMPRESSIONS_SQL),
    ("sends_per_user", jobs.sends_per_user, rollups.SENDS_PER_USER_SQL),
    ("impressions_per_user", jobs.impressions_per_user, rollups.IMPRESSIONS_PER_USER_SQL),
    ("clicks_per_user", jobs.clicks_per_user, rollups.CLICKS_PER_USER_SQL),
    ("purchases_per_user", jobs.purchases_per_user, rollups.PURCHASES_PER_USER_SQL),
    ("campaign_clickers", jobs.campaign_clickers, rollups.CAMPAIGN_CLICKERS_SQL),
    ("campaign_viewers", jobs.campaign_viewers, rollups.CAMPAIGN_VIEWERS_SQL),
    ("user_events", jobs.user_events, rollups.USER_EVENTS_SQL),
    ("user_events_zero_filled", jobs.user_events_zero_filled, rollups.USER_EVENTS_ZERO_FILLED_SQL),
    ("campaign_reach", jobs.campaign_reach, rollups.CAMPAIGN_REACH_SQL),
    ("popularity_score", jobs.popularity_score, scoring.POPULARITY_SCORE_SQL),
    ("popularity_bounds", jobs.popularity_bounds, scoring.POPULARITY_BOUNDS_SQL),
    ("popularity_scaled", jobs.popularity_scaled, scoring.POPULARITY_SCALED_SQL),
    ("top_campaigns", jobs.top_campaigns, scoring.TOP_CAMPAIGNS_SQL),
    ("send_feed_profile", jobs.send_feed_profile, profiles.SEND_FEED_PROFILE_SQL),
    ("user_events_profile", jobs.user_events_profile, profiles.USER_EVENTS_PROFILE_SQL),
    ("land_raw_events", jobs.land_raw_events, refresh.LAND_RAW_EVENTS_SQL),
    ("full_refresh", jobs.full_refresh, refresh.FULL_REFRESH_SQL),
    ("environment_tables", jobs.environment_tables, refresh.ENVIRONMENT_TABLES_SQL),
    ("user_events_refresh", jobs.user_events_refresh, rollups.USER_EVENTS_SQL),
    ("publish_user_events", jobs.publish_user_events, rollups.USER_EVENTS_SQL),
    ("campaign_popularity_refresh", jobs.campaign_popularity_refresh, scoring.POPULARITY_SCALED_SQL),
    ("publish_campaign_popularity", jobs.publish_campaign_popularity, scoring.POPULARITY_SCALED_SQL),
    ("table_overwrite", jobs.table_overwrite, extract.EXTRACT_CLICKS_SQL),
    ("table_scan", jobs.table_scan, jobs.TABLE_SCAN_SQL),
    ("deduplicated_user_events", jobs.deduplicated_user_events, activity.DEDUPLICATED_USER_EVENTS_SQL),
    ("click_survival", jobs.click_survival, journeys.CLICK_SURVIVAL_SQL),
    ("variation_uplift", jobs.variation_uplift, journeys.VARIATION_UPLIFT_SQL),
    ("user_churn", jobs.user_churn, activity.USER_CHURN_SQL),
    ("campaign_funnel", jobs.campaign_funnel, activity.CAMPAIGN_FUNNEL_SQL),
    ("card_engagement", jobs.card_engagement, activity.CARD_ENGAGEMENT_SQL),
    ("campaign_popularity_named", jobs.campaign_popularity_named, scoring.CAMPAIGN_POPULARITY_NAMED_SQL),
    ("one_sided_campaigns", jobs.one_sided_campaigns, activity.ONE_SIDED_CAMPAIGNS_SQL),
    ("users_sent_never_viewed", jobs.users_sent_never_viewed, activity.USERS_SENT_NEVER_VIEWED_SQL),
    ("user_first_last_seen", jobs.user_first_last_seen, activity.USER_FIRST_LAST_SEEN_SQL),
    ("weekly_user_events", jobs.weekly_user_events, activity.WEEKLY_USER_EVENTS_SQL),
    ("purchase_revenue_by_product", jobs.purchase_revenue_by_product, activity.PURCHASE_REVENUE_BY_PRODUCT_SQL),
    ("purchase_attribution", jobs.purchase_attribution, attribution.PURCHASE_ATTRIBUTION_SQL),
    ("daily_active_users", jobs.daily_active_users, activity.DAILY_ACTIVE_USERS_SQL),
    ("custom_event_daily_counts", jobs.custom_event_daily_counts, activity.CUSTOM_EVENT_DAILY_COUNTS_SQL),
    ("heavy_users", jobs.heavy_users, activity.HEAVY_USERS_SQL),
    ("shared_devices", jobs.shared_devices, activity.SHARED_DEVICES_SQL),
    ("shared_ad_ids", jobs.shared_ad_ids, activity.SHARED_AD_IDS_SQL),
    ("platform_counts", jobs.platform_counts, activity.PLATFORM_COUNTS_SQL),
    ("user_sessions", jobs.user_sessions, sessions.USER_SESSIONS_SQL),
    ("invalid_properties", jobs.invalid_properties, quality.INVALID_PROPERTIES_SQL),
    ("late_arrivals", jobs.late_arrivals, quality.LATE_ARRIVALS_SQL),
    ("arrivals_per_hour", jobs.arrivals_per_hour, quality.ARRIVALS_PER_HOUR_SQL),
    ("deduplicate_feeds", jobs.deduplicate_feeds, cleaning.DEDUPLICATE_FEEDS_SQL),
    ("quarantine_bad_events", jobs.quarantine_bad_events, quality.QUARANTINE_BAD_EVENTS_SQL),
    ("variation_engagement", jobs.variation_engagement, activity.VARIATION_ENGAGEMENT_SQL),
    ("workspace_popularity", jobs.workspace_popularity, scoring.WORKSPACE_POPULARITY_SQL),
    ("campaign_window_reach", jobs.campaign_window_reach, activity.CAMPAIGN_WINDOW_REACH_SQL),
    ("campaign_audience_overlap", jobs.campaign_audience_overlap, audiences.AUDIENCE_OVERLAP_SQL),
    ("campaign_popularity_history", jobs.campaign_popularity_history, history.POPULARITY_HISTORY_SQL),
    ("assign_anonymous_events", jobs.assign_anonymous_events, anonymous.ASSIGN_ANONYMOUS_EVENTS_SQL),
    ("streaming_user_events", jobs.streaming_user_events, rollups.USER_EVENTS_SQL),
    ("streaming_campaign_reach", jobs.streaming_campaign_reach, rollups.CAMPAIGN_REACH_SQL),
    ("streaming_send_profile", jobs.streaming_send_profile, profiles.SEND_FEED_PROFILE_SQL),
    ("streaming_deduplicated_impressions", jobs.streaming_deduplicated_impressions, streaming.DEDUPLICATED_IMPRESSIONS_SQL),
    ("hourly_impressions", jobs.hourly_impressions, streaming.HOURLY_IMPRESSIONS_SQL),
    ("streamed_click_delay", jobs.streamed_click_delay, delays.CLICK_DELAY_SQL),
    ("unseen_card_alerts", jobs.unseen_card_alerts, unseen.UNSEEN_CARD_ALERTS_SQL),
    ("streaming_user_sessions", jobs.streaming_user_sessions, sessions.USER_SESSIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_equivalent_sql(spark, name, job, sql, folder):
    from tests.conftest import sf_dir

    source = sf_dir(folder)
    got = rows_of_spark(job(spark, source))
    want = rows_of_duck(duck(source).sql(sql))
    assert_same_rows(got, want)
