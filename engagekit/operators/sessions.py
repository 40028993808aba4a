"""Sessions: runs of a user's events with no gap longer than a threshold.

Two phases keep a very active user from landing in one task:

1. Events are counted by user and second, then grouped by user *and UTC day* and cut into sessions with
   Spark's session windows (sort, then one streaming merge pass). A hot
   user's history is spread over one task per day.
2. Only sessions can cross a day boundary, so the day sessions of each user
   are stitched: ordered by start, a session continues the previous chain
   when it starts at most the gap after that chain's last event. This pass
   sees one row per day session, far fewer than events.

An event joins the open session when it comes at most the gap after the
previous event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_SECONDS = 1800
DAY_SECONDS = 86400


def day_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Sessions of known users cut at bucket boundaries, with distinct event counts."""
    known = events.where(F.col("user_id").isNotNull()).select("id", "user_id", "time").distinct()
    # One row for each user and second: at most 86,400 of them for a user's day.
    e = known.groupBy("user_id", "time").agg(F.count("id").alias("_n"))
    bucket = F.floor(F.col("time") / F.lit(bucket_seconds)).alias("_bucket")
    window = F.session_window(F.timestamp_seconds("time"), f"{gap_seconds} seconds")
    return e.groupBy("user_id", bucket, window.alias("_session")).agg(
        F.min("time").alias("session_start"),
        F.max("time").alias("session_end"),
        F.sum("_n").alias("events"),
    ).drop("_session", "_bucket")


def stitch(pieces: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge consecutive session pieces of a user whose gap is at most ``gap_seconds``."""
    by_start = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(prev_end.isNull() | (F.col("session_start") - prev_end > F.lit(gap_seconds)), F.lit(1)).otherwise(F.lit(0))
    chained = pieces.withColumn("_new", starts).withColumn(
        "_chain", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return chained.groupBy("user_id", "_chain").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").cast("bigint").alias("events"),
    ).drop("_chain")


def user_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """(user_id, session_start, session_end, events) per session of known users.

    Events are counted by distinct id, so repeated deliveries (same id, same
    time) count once.
    """
    return stitch(day_sessions(events, gap_seconds), gap_seconds)


# Equivalent SQL (DuckDB dialect): a new session starts where the gap to the previous event exceeds 1800 s.
USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT ON (id) id, user_id, time FROM custom_events WHERE user_id IS NOT NULL),
     g AS (SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY user_id ORDER BY time) <= 1800
                          THEN 0 ELSE 1 END AS new_session FROM e),
     s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY time, id
                                            ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) AS events
FROM s GROUP BY user_id, session
"""
