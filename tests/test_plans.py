"""Physical plans: shuffles, pruning, pushdown, and no Python in the rollups."""

from __future__ import annotations

from engagekit.plans import jobs


def _plan(df) -> str:
    df.collect()  # settle the adaptive plan
    return df._jdf.queryExecution().executedPlan().toString()


def test_fused_rollup_shuffles_once(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = jobs.user_events(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_reach_shuffles_twice(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = jobs.campaign_reach(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 2


def test_scans_read_only_needed_columns_and_push_filters(spark, sf001):
    plan = jobs.attributed_clicks(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(campaign_id)]" in plan
    assert "ReadSchema: struct<user_id:string,time:bigint,campaign_id:string,content_card_id:string>" in plan
    plan = jobs.user_events(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:string>" in plan


def test_no_python_in_core_plans(spark, sf001):
    for job in (jobs.user_events, jobs.campaign_reach, jobs.popularity_scaled, jobs.send_feed_profile, jobs.purchase_attribution):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, job.__name__


def test_scaled_popularity_uses_scalar_subqueries_not_joins(spark, sf001):
    plan = jobs.popularity_scaled(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Subquery" in plan


def _exchanges(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.strip() for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_hot_users_are_split_by_day_in_sessions_and_attribution(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sessions_plan = _exchanges(jobs.user_sessions(spark, sf001))
        attribution_plan = _exchanges(jobs.purchase_attribution(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The event-level shuffle is keyed by user and a second (day) key.
    def keys(e):
        inner = e.split("hashpartitioning(", 1)[1].rsplit(")", 1)[0]
        return [k.strip().split("#")[0] for k in inner.split(",")][:-1]

    assert any(keys(e)[0] == "user_id" and len(keys(e)) == 2 for e in sessions_plan)
    assert any(keys(e) == ["user_id", "day"] for e in attribution_plan)


def test_deduplication_stays_hash_based(spark, sf001):
    for job in (jobs.purchase_revenue_by_product, jobs.custom_event_daily_counts, jobs.purchase_attribution):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "first(" not in plan, job.__name__
