"""The view behind each click, and the time between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def card_events(views: DataFrame, clicks: DataFrame) -> DataFrame:
    """Views and clicks in one table, told apart by ``is_click``."""
    columns = ["id", "user_id", "content_card_id", "time"]
    return views.select(*columns, F.lit(False).alias("is_click")).unionByName(clicks.select(*columns, F.lit(True).alias("is_click")))


def click_delay(events: DataFrame) -> DataFrame:
    """(click_id, view_id, delay_seconds): the user's latest view of the card in the day before each click.

    Of views at the same time the one with the least id counts. Without a view or a user
    both are null. A view is put both into its day and into the next, so a card's events
    are split by day and one window never holds a user's whole history.
    """
    day = F.floor(F.col("time") / SECONDS_PER_DAY)
    clicks = events.where("is_click").select("*", day.alias("day"))
    views = events.where(~F.col("is_click") & F.col("user_id").isNotNull()).select("*", F.explode(F.array(day, day + 1)).alias("day"))
    order = ["time", "is_click", F.desc("id")]
    before = Window.partitionBy("user_id", "content_card_id", "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    view = F.last(F.when(~F.col("is_click"), F.struct("id", "time")), ignorenulls=True).over(before)
    # Clicks without a user have nothing to look for, and would meet in one task.
    known = F.col("user_id").isNotNull()
    matched = clicks.where(known).unionByName(views).withColumn("view", view).where("is_click")
    delay = F.col("time") - F.col("view.time")
    near = matched.withColumn("view", F.when(delay <= SECONDS_PER_DAY, F.col("view")))
    found = near.select(F.col("id").alias("click_id"), F.col("view.id").alias("view_id"), delay.alias("delay_seconds"))
    nobody = clicks.where(~known).select(
        F.col("id").alias("click_id"), F.lit(None).cast("string").alias("view_id"), F.lit(None).cast("bigint").alias("delay_seconds")
    )
    return found.unionByName(nobody).distinct()


# Equivalent SQL (DuckDB dialect).
CLICK_DELAY_SQL = """
SELECT c.id AS click_id, first(v.id ORDER BY v.time DESC, v.id) AS view_id, min(c.time - v.time) AS delay_seconds
FROM (SELECT DISTINCT id, user_id, content_card_id, time FROM card_clicks) AS c
LEFT JOIN card_impressions AS v
  ON v.user_id = c.user_id AND v.content_card_id = c.content_card_id AND v.time BETWEEN c.time - 86400 AND c.time
GROUP BY c.id
"""
