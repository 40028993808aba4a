"""Which users will click a campaign they are shown, learnt from earlier views and clicks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.operators.activity import tagged

# A campaign's or user's own click rate counts as much as the overall rate once it rests on so many pairs.
CAMPAIGN_PRIOR, USER_PRIOR = 20, 100


def _log_odds(clicked: Column, shown: Column, base: Column, prior: int) -> Column:
    """Log odds of a click rate, drawn towards ``base`` where few pairs support it."""
    rate = (F.coalesce(clicked, F.lit(0)) + base * prior) / (F.coalesce(shown, F.lit(0)) + prior)
    return F.log(rate / (1 - rate))


def click_probability(impressions: DataFrame, clicks: DataFrame, cut: datetime) -> DataFrame:
    """The chance of a click for every user and campaign first seen together at or after ``cut``.

    Odds are the overall odds times how far the campaign's and the user's own
    odds depart from them. Only rows that arrived before the cut are learnt
    from; without any view before it, ``click_probability`` is NULL.
    """
    rows = tagged({"views": impressions, "clicks": clicks}, "user_id", "campaign_id", "loaded_at")
    rows = rows.where(F.col("user_id").isNotNull() & F.col("campaign_id").isNotNull())
    is_view, early = F.col("_feed") == 0, F.col("loaded_at") < F.lit(cut)
    pairs = rows.groupBy("user_id", "campaign_id").agg(
        F.min(F.when(is_view, F.col("loaded_at"))).alias("_seen"), F.max((~is_view & early).cast("int")).alias("_click")
    )
    known = F.col("_seen") < F.lit(cut)
    # A user has at most one pair for each campaign of the catalogue.
    user = Window.partitionBy("user_id")
    pairs = pairs.where(F.col("_seen").isNotNull()).select(
        "campaign_id", "user_id", "_click", known.alias("_known"),
        F.sum(F.when(known, F.col("_click"))).over(user).alias("_user_clicked"), F.count(F.when(known, 1)).over(user).alias("_user_shown"),
    ).checkpoint()
    campaigns = pairs.where("_known").groupBy("campaign_id").agg(F.sum("_click").alias("_clicked"), F.count(F.lit(1)).alias("_shown"))
    # Half a click more keeps the rate between 0 and 1; without any pair it is NULL.
    overall = campaigns.agg(((F.sum("_clicked") + 0.5) / (F.sum("_shown") + 1)).alias("_base")).scalar()
    scored = pairs.where(~F.col("_known")).join(campaigns, "campaign_id", "left").withColumn("_base", overall)
    base = F.col("_base")
    odds = (
        _log_odds(F.col("_clicked"), F.col("_shown"), base, CAMPAIGN_PRIOR)
        + _log_odds(F.col("_user_clicked"), F.col("_user_shown"), base, USER_PRIOR)
        - F.log(base / (1 - base))
    )
    return scored.select("user_id", "campaign_id", (1 / (1 + F.exp(-odds))).alias("click_probability"))
