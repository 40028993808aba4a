"""Streaks of cards that a user was sent and did not look at.

A send is seen if the user views any card from its time to a day later. A streak is a
run of unseen sends with no seen one between. Events are first summed up by user and
day, so no task holds a user's whole history: ``streaks`` gets one row for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
MIN_CARDS = 3


def by_day(events: DataFrame) -> DataFrame:
    """Sends, and views under each day whose sends they can be the answer to.

    ``events`` has id, user_id, time and is_send. Rows without a user or a time are left out.
    """
    day = F.floor(F.col("time") / SECONDS_PER_DAY)
    days = F.when(F.col("is_send"), F.array(day)).otherwise(F.array(day - 1, day))
    known = events.where(F.col("user_id").isNotNull() & F.col("time").isNotNull())
    # Views need no id: those of one second count as one.
    send_id = F.when(F.col("is_send"), F.col("id")).alias("id")
    return known.select(send_id, "user_id", "time", "is_send", F.explode(days).alias("day")).distinct()


def day_summaries(events: DataFrame, judged_until: int) -> DataFrame:
    """(user_id, day, seen, unseen) from ``by_day`` events, for sends up to the time ``judged_until``.

    ``seen`` counts the seen sends. ``unseen`` holds the runs of unseen sends, each with the
    number of seen ones before it in ``after``. A short run that lies between seen sends of
    its day can't grow, and is left out. Repeated events count once.
    """
    judged = events.where(~F.col("is_send") | (F.col("time") <= judged_until))
    # All windows share one order, so a day's events are sorted once: the latest first, and views before sends of their second.
    latest_first = Window.partitionBy("user_id", "day").orderBy(F.desc("time"), "is_send", "id")
    until_now = latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    event = F.struct("time", "is_send", "id")
    next_view = F.min(F.when(~F.col("is_send"), F.col("time"))).over(until_now)
    answered = judged.select(
        "user_id", "day", "time", "is_send", "id", next_view.alias("next_view"), F.lag(event).over(latest_first).eqNullSafe(event).alias("repeated")
    )
    is_seen = F.coalesce(F.col("next_view") - F.col("time") <= SECONDS_PER_DAY, F.lit(False))
    sends = answered.where("is_send AND NOT repeated").withColumn("is_seen", is_seen)
    unseen = ~F.col("is_seen")
    # A run's sends have equally many seen ones after them.
    runs = sends.withColumn("later", F.count_if("is_seen").over(until_now)).groupBy("user_id", "day", "later").agg(
        F.count_if("is_seen").alias("seen"),
        F.min(F.when(unseen, F.col("time"))).alias("first"),
        F.max(F.when(unseen, F.col("time"))).alias("last"),
        F.count_if(unseen).alias("cards"),
    )
    run = F.when(F.col("cards") > 0, F.struct("later", "first", "last", "cards"))
    days = runs.groupBy("user_id", "day").agg(F.sum("seen").alias("seen"), F.collect_list(run).alias("unseen"))
    can_count = f"r.cards >= {MIN_CARDS} OR r.later = 0 OR r.later = seen"
    placed = "named_struct('after', seen - r.later, 'first', r.first, 'last', r.last, 'cards', r.cards)"
    return days.withColumn("unseen", F.expr(f"transform(filter(unseen, r -> {can_count}), r -> {placed})"))


def streaks(days: DataFrame) -> DataFrame:
    """(user_id, streak_start, streak_end, cards) for each streak of ``MIN_CARDS`` sends or more.

    Runs belong to one streak if equally many seen moments lie before them in all days.
    """
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("seen").over(earlier), F.lit(0))
    runs = days.withColumn("before", before).select("user_id", "before", F.explode("unseen").alias("run"))
    found = runs.groupBy("user_id", F.col("before") + F.col("run.after")).agg(
        F.min("run.first").alias("streak_start"), F.max("run.last").alias("streak_end"), F.sum("run.cards").alias("cards")
    )
    return found.where(F.col("cards") >= MIN_CARDS).select("user_id", "streak_start", "streak_end", "cards")


# Equivalent SQL (DuckDB dialect). A send is judged once a day has passed by the latest arrival.
UNSEEN_CARD_ALERTS_SQL = """
WITH arrivals AS (SELECT loaded_at FROM card_sends UNION ALL SELECT loaded_at FROM card_impressions),
     sends AS (SELECT DISTINCT id, user_id, time FROM card_sends
               WHERE user_id IS NOT NULL
                 AND (time + 86400) * 1000000 <= (SELECT max(epoch_us(loaded_at)) FROM arrivals)),
     judged AS (SELECT *, EXISTS (SELECT 1 FROM card_impressions AS v WHERE v.user_id = sends.user_id
                                  AND v.time BETWEEN sends.time AND sends.time + 86400) AS seen FROM sends),
     runs AS (SELECT *, count(CASE WHEN seen THEN 1 END) OVER (PARTITION BY user_id ORDER BY time) AS run FROM judged)
SELECT user_id, min(time) AS streak_start, max(time) AS streak_end, count(*) AS cards
FROM runs WHERE NOT seen GROUP BY user_id, run HAVING count(*) >= 3
"""
