"""Purchase attribution: credit each purchase to the buyer's latest recent click.

This is an as-of join (latest click at or before the purchase, within a
look-back) written without a per-user window over all history. Time is cut
into day buckets; each (user, day) bucket holds that day's clicks and
purchases plus, for each of the previous look-back days, that day's latest
click. A running maximum over the bucket, ordered by time, then gives each
purchase its latest click. A hot user is thus split into one task per day,
and only one carried row per earlier day is replicated.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEK_SECONDS = 604800
DAY_SECONDS = 86400


def _bucket(c: str, width: int):
    return F.floor(F.col(c) / F.lit(width)).cast("bigint")


def attributed_purchases(
    purchases: DataFrame,
    clicks: DataFrame,
    lookback_seconds: int = WEEK_SECONDS,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """(id, user_id, time, price, campaign_id, click_time) per attributed purchase.

    Purchases are taken once per id; a purchase goes to the campaign of the
    same user's latest click with click time <= purchase time and at most
    ``lookback_seconds`` earlier; among clicks in the same second the least
    campaign id wins. Purchases without such a click are left out.
    """
    buys = (
        purchases.where(F.col("user_id").isNotNull())
        .select("id", "user_id", "time", "price")
        .distinct()  # rows sharing an id are copies
    )
    # One click per user and second: the least campaign id of that second.
    taps = (
        clicks.where(F.col("user_id").isNotNull() & F.col("campaign_id").isNotNull())
        .groupBy("user_id", "time")
        .agg(F.min("campaign_id").alias("campaign_id"))
    )
    click = F.struct(F.col("time").alias("t"), F.col("campaign_id").alias("c"))
    carry_days = math.ceil(lookback_seconds / bucket_seconds)
    daily_last = taps.groupBy("user_id", _bucket("time", bucket_seconds).alias("day")).agg(
        F.max(click).alias("click")
    )
    carried = daily_last.select(
        "user_id",
        F.explode(F.sequence(F.col("day") + 1, F.col("day") + carry_days)).alias("day"),
        F.col("click.t").alias("time"),
        F.lit(0).alias("kind"),
        "click",
        F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("double").alias("price"),
    )
    same_day = taps.select(
        "user_id",
        _bucket("time", bucket_seconds).alias("day"),
        "time",
        F.lit(0).alias("kind"),
        click.alias("click"),
        F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("double").alias("price"),
    )
    bought = buys.select(
        "user_id",
        _bucket("time", bucket_seconds).alias("day"),
        "time",
        F.lit(1).alias("kind"),
        F.lit(None).cast(daily_last.schema["click"].dataType).alias("click"),
        "id",
        "price",
    )
    stream = carried.unionByName(same_day).unionByName(bought)
    # Clicks sort before a purchase in the same second, so they count.
    upto = (
        Window.partitionBy("user_id", "day")
        .orderBy("time", "kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = stream.withColumn("latest", F.max("click").over(upto))
    return latest.where(
        (F.col("kind") == 1)
        & F.col("latest").isNotNull()
        & (F.col("time") - F.col("latest.t") <= F.lit(lookback_seconds))
    ).select(
        "id", "user_id", "time", "price", F.col("latest.c").alias("campaign_id"), F.col("latest.t").alias("click_time")
    )


def purchase_attribution(purchases: DataFrame, clicks: DataFrame, lookback_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Per campaign: attributed purchases and their revenue (NULL when no price)."""
    return (
        attributed_purchases(purchases, clicks, lookback_seconds)
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue"))
    )


# Equivalent SQL (DuckDB dialect): the as-of lookup by brute force over every candidate click.
PURCHASE_ATTRIBUTION_SQL = """
WITH p AS (SELECT DISTINCT ON (id) id, user_id, time, price
           FROM purchase_events WHERE user_id IS NOT NULL),
     c AS (SELECT user_id, time, campaign_id FROM card_clicks
           WHERE user_id IS NOT NULL AND campaign_id IS NOT NULL),
     m AS (SELECT p.id, p.user_id, p.price, max(c.time) AS ct
           FROM p JOIN c ON c.user_id = p.user_id AND c.time <= p.time AND p.time - c.time <= 604800
           GROUP BY p.id, p.user_id, p.price),
     w AS (SELECT m.id, m.price, min(c.campaign_id) AS campaign_id
           FROM m JOIN c ON c.user_id = m.user_id AND c.time = m.ct
           GROUP BY m.id, m.price)
SELECT campaign_id, count(*) AS purchases, sum(price) AS revenue FROM w GROUP BY campaign_id
"""
