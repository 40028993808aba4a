"""Estimated viewers of each campaign over the last four weeks, from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import epoch_day
from engagekit.sources.catalog import Layer

DAILY_VIEWERS = "campaign_daily_viewers"
DAYS = 28
# Sketches of 2^13 registers have a standard error of about 1.2 %, and take 8 KB when full.
SKETCH_SIZE = 13


def add_daily_viewers(spark: SparkSession, impressions: DataFrame, processed: Layer) -> None:
    """Add the impressions that arrived since the last run to the stored daily summaries.

    A summary is a sketch of a campaign's viewers on one day. Rows that arrived at the very
    last stored moment are read again, which changes nothing: a viewer counts once in a
    sketch. For the same reason a run that stopped can simply be repeated.
    """
    stored = processed.find(spark, DAILY_VIEWERS)
    mark = None if stored is None else stored.agg(F.max("loaded_at")).first()[0]
    new = impressions.where(F.col("user_id").isNotNull() & F.col("campaign_id").isNotNull())
    new = new if mark is None else new.where(F.col("loaded_at") >= F.lit(mark))
    daily = new.groupBy("campaign_id", epoch_day("time").alias("day")).agg(
        F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("viewers"), F.max("loaded_at").alias("loaded_at")
    )
    name = "start" if mark is None else mark.strftime("%Y%m%dT%H%M%S%f")
    processed.write_increment(spark, daily, DAILY_VIEWERS, name)


def rolling_reach(daily: DataFrame, days: int = DAYS) -> DataFrame:
    """For each campaign and day with views: the estimated viewers of that day and those before it.

    A campaign has one summary for each day, so its window stays small however many views it has.
    """
    whole = daily.groupBy("campaign_id", "day").agg(F.hll_union_agg("viewers").alias("viewers"))
    window = Window.partitionBy("campaign_id").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return whole.select("campaign_id", "day", F.hll_sketch_estimate(F.hll_union_agg("viewers").over(window)).alias("viewers"))
