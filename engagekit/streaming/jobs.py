"""Streaming rollups: keep results current as feed rows arrive.

Each job reads feeds as streams of appended files, keeps its aggregation
state in Spark's state store, and records progress in a checkpoint folder,
so a restart after a stop resumes from the last committed micro-batch and
neither loses nor double-counts rows.

Aggregations run in update mode: a micro-batch carries only the keys whose
values changed, with their full current values. They are appended to the table's
change log (``changes``), so the work per batch follows the batch, not the size
of the table, and a stop at any point loses nothing.

Exact distinct counts are kept as de-duplication state (one entry per
distinct key), as Spark does not maintain distinct aggregates on streams.
For very large state, set ``spark.sql.streaming.stateStore.providerClass``
to the RocksDB provider on the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from engagekit.functions.columns import MICROS_PER_SECOND, epoch_window_start
from engagekit.operators.delays import card_events, click_delay
from engagekit.operators.rollups import USER_COUNT_COLUMNS
from engagekit.operators.sessions import user_sessions
from engagekit.operators.unseen import SECONDS_PER_DAY, by_day, day_summaries, streaks
from engagekit.sources.catalog import Layer, run_concurrently
from engagekit.streaming.changes import ChangeLog

_FEED = "_feed"
PUBLISH_EVERY = 60


def _tagged(streams: Mapping[str, DataFrame], *columns) -> DataFrame:
    parts = [df.select(*columns, F.lit(i).alias(_FEED)) for i, df in enumerate(streams.values())]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _start(result: DataFrame, layer: Layer, log: ChangeLog, checkpoint: str, available_now: bool, write=None) -> StreamingQuery:
    """Keep ``log`` current; ``write(rows, run, batch id)`` replaces the plain append.

    A stream that goes on publishes its table every ``PUBLISH_EVERY`` batches. After one that
    stops once it has read everything, the caller publishes it.
    """
    spark, folder = result.sparkSession, f"{checkpoint}/{log.table}"
    write = write or (lambda rows, run, batch_id: log.append(layer, rows, run, batch_id))
    runs: list[str] = []

    def handle(rows: DataFrame, batch_id: int) -> None:
        if not runs:
            runs.append(log.run_of(spark, layer, folder))
        write(rows, runs[0], batch_id)
        if not available_now and batch_id % PUBLISH_EVERY == PUBLISH_EVERY - 1:
            log.publish(spark, layer)

    writer = result.writeStream.outputMode("update").option("checkpointLocation", folder).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---- per-user rollup -------------------------------------------------------------


def user_event_counts_stream(streams: Mapping[str, DataFrame], key: str = "user_id") -> DataFrame:
    """Streaming form of ``rollups.event_counts`` (a stateful streaming aggregation)."""
    names = list(streams)
    u = _tagged(streams, key)
    null_feed = F.when(F.col(key).isNull(), F.col(_FEED)).alias("_null_feed")
    counts = [F.sum(F.when(F.col(_FEED) == i, F.lit(1).cast("bigint"))).alias(n) for i, n in enumerate(names)]
    return u.groupBy(F.col(key), null_feed).agg(*counts)


# Null users have one row for each feed, told apart by the count that is set.
USER_EVENTS = ChangeLog(
    "agg_user_events",
    ", ".join(["user_id string", *[f"{c} bigint" for c in USER_COUNT_COLUMNS]]),
    ("user_id", *[f"user_id IS NULL AND {c} IS NOT NULL" for c in USER_COUNT_COLUMNS]),
)


def run_user_events(
    streams: Mapping[str, DataFrame], processed: Layer, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``USER_EVENTS`` equal to the per-user rollup of every row read so far.

    ``streams`` maps the four count columns to their feeds.
    """
    result = user_event_counts_stream(streams).drop("_null_feed")
    return _start(result, processed, USER_EVENTS, checkpoint, available_now)


# ---- campaign reach -----------------------------------------------------------------


def reach_stream(streams: Mapping[str, DataFrame], key: str = "campaign_id", of: str = "user_id") -> DataFrame:
    """Streaming form of ``rollups.reach``: distinct triples as state, then counts."""
    names = list(streams)
    u = _tagged({n: s.where(F.col(key).isNotNull()) for n, s in streams.items()}, key, of)
    triples = u.dropDuplicates([key, of, _FEED])
    known = F.when(F.col(of).isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    counts = [F.sum(F.when(F.col(_FEED) == i, known)).alias(n) for i, n in enumerate(names)]
    return triples.groupBy(key).agg(*counts)


CAMPAIGN_REACH = ChangeLog(
    "campaign_reach", "campaign_id string, num_clicks bigint, num_impressions bigint", ("campaign_id",)
)


def run_campaign_reach(
    streams: Mapping[str, DataFrame], processed: Layer, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``CAMPAIGN_REACH`` current; ``streams`` has the feeds for num_clicks and num_impressions."""
    return _start(reach_stream(streams), processed, CAMPAIGN_REACH, checkpoint, available_now)


# ---- send-feed profile ---------------------------------------------------------------


def send_profile_stream(sends: DataFrame) -> DataFrame:
    """Per (kind, value) counts: one 'row' group, one group per user and per device."""
    items = F.explode(
        F.array(
            F.struct(F.lit("row").alias("kind"), F.lit(None).cast("string").alias("value")),
            F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("value")),
            F.struct(F.lit("device").alias("kind"), F.col("device_id").alias("value")),
        )
    )
    exploded = sends.select(items.alias("item")).select("item.kind", "item.value")
    return exploded.where((F.col("kind") == "row") | F.col("value").isNotNull()).groupBy("kind", "value").agg(
        F.count(F.lit(1)).alias("n")
    )


def profile_from_state(state: DataFrame) -> DataFrame:
    """The one-row send profile from the (kind, value, n) state."""
    return state.agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "row", F.col("n"))), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.when(F.col("kind") == "user", F.lit(1))).alias("unique_user_count"),
        F.count(F.when(F.col("kind") == "device", F.lit(1))).alias("unique_device_id"),
    )


SEND_PROFILE = ChangeLog(
    "send_feed_profile", "kind string, value string, n bigint", ("kind", "value"), result=profile_from_state
)


def run_send_profile(sends: DataFrame, processed: Layer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the (kind, value, n) state current, and the profile that follows from it."""
    return _start(send_profile_stream(sends), processed, SEND_PROFILE, checkpoint, available_now)


# ---- de-duplicated landing -------------------------------------------------------------


def run_deduplicated_landing(
    spark: SparkSession,
    stream: DataFrame,
    layer: Layer,
    checkpoint: str,
    table: str,
    key: str = "id",
    available_now: bool = True,
) -> StreamingQuery:
    """Append each event id once to ``table``'s folder through the exactly-once file sink."""
    deduped = stream.dropDuplicates([key])
    writer = (
        deduped.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/{table}")
        .option("path", layer.path(table))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---- sessions --------------------------------------------------------------------------


USER_SESSIONS = ChangeLog(
    "user_sessions", "user_id string, session_start bigint, session_end bigint, events bigint", ("user_id",)
)
SESSION_EVENTS = ChangeLog("user_session_events", "id string, user_id string, time bigint, part int", ("id",), "part")
# The landed events are stored in so many parts, by a hash of the user.
EVENT_PARTS = 256


def run_user_sessions(events: DataFrame, layer: Layer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``USER_SESSIONS`` equal to the sessions of every custom event read so far.

    A late event can join or bridge any earlier session of its user, so each
    micro-batch adds its events to ``SESSION_EVENTS`` and recomputes all
    sessions of just the batch's users. It reads only the parts of the landed
    events that these users are in.
    """
    spark = events.sparkSession
    events_run: list[str] = []

    def write(batch: DataFrame, run: str, batch_id: int) -> None:
        if not events_run:
            events_run.append(SESSION_EVENTS.run_of(spark, layer, f"{checkpoint}/{USER_SESSIONS.table}"))
        part = F.pmod(F.xxhash64("user_id"), F.lit(EVENT_PARTS)).cast("int").alias("part")
        rows = batch.where(F.col("user_id").isNotNull()).select("id", "user_id", "time", part)
        SESSION_EVENTS.append(layer, rows, events_run[0], batch_id)
        users = rows.select("user_id", "part").distinct()
        parts = [r["part"] for r in users.select("part").distinct().collect()]  # at most EVENT_PARTS
        if parts:
            landed = SESSION_EVENTS.rows(spark, layer, events_run[0]).where(F.col("part").isin(parts))
            history = landed.join(users.select("user_id"), "user_id", "left_semi")
            USER_SESSIONS.append(layer, user_sessions(history), run, batch_id)

    return _start(events, layer, USER_SESSIONS, checkpoint, available_now, write)


# ---- clicks and their views -------------------------------------------------------------


CLICK_DELAYS = ChangeLog("click_delays", "click_id string, view_id string, delay_seconds bigint", ("click_id",))
CARD_EVENTS = ChangeLog(
    "click_delay_events",
    "id string, user_id string, content_card_id string, time bigint, is_click boolean, part int",
    ("id", "is_click"),
    "part",
)


def run_click_delays(
    views: DataFrame, clicks: DataFrame, layer: Layer, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``CLICK_DELAYS`` equal to ``click_delay`` of every view and click read so far.

    A view can arrive long after its click, so no watermark may drop either. Each
    micro-batch adds its events to ``CARD_EVENTS``, and matches the clicks of just those
    users and cards anew that it brought events of.
    """
    spark = clicks.sparkSession
    events_run: list[str] = []

    def write(batch: DataFrame, run: str, batch_id: int) -> None:
        if not events_run:
            events_run.append(CARD_EVENTS.run_of(spark, layer, f"{checkpoint}/{CLICK_DELAYS.table}"))
        part = F.pmod(F.xxhash64("user_id", "content_card_id"), F.lit(EVENT_PARTS)).cast("int").alias("part")
        known = batch.where(F.col("user_id").isNotNull()).select("*", part)
        CARD_EVENTS.append(layer, known, events_run[0], batch_id)
        touched = known.select("user_id", "content_card_id", "part").distinct()
        parts = [r["part"] for r in touched.select("part").distinct().collect()]  # at most EVENT_PARTS
        landed = CARD_EVENTS.rows(spark, layer, events_run[0]).where(F.col("part").isin(parts))
        history = landed.join(touched.drop("part"), ["user_id", "content_card_id"], "left_semi").select(*batch.columns)
        CLICK_DELAYS.append(layer, click_delay(history.unionByName(batch.where(F.col("user_id").isNull()))), run, batch_id)

    return _start(card_events(views, clicks), layer, CLICK_DELAYS, checkpoint, available_now, write)


# ---- cards that nobody looks at ----------------------------------------------------------


# A user without streaks has one row of nulls, which replaces the streaks it had before.
UNSEEN_CARD_ALERTS = ChangeLog(
    "unseen_card_alerts",
    "user_id string, streak_start bigint, streak_end bigint, cards bigint",
    ("user_id",),
    result=lambda rows: rows.where(F.col("streak_start").isNotNull()),
)
SENDS_AND_VIEWS = ChangeLog(
    "unseen_card_events",
    "id string, user_id string, time bigint, is_send boolean, day int",
    ("id", "user_id", "time", "is_send", "day"),
    "day",
)
SEND_DAYS = ChangeLog(
    "unseen_card_days",
    "user_id string, day int, seen bigint, unseen array<struct<after: bigint, first: bigint, last: bigint, cards: bigint>>",
    ("user_id", "day"),
)
JUDGED_UNTIL = ChangeLog("unseen_card_clock", "judged_until bigint", ("true",))


def run_unseen_card_alerts(
    sends: DataFrame, views: DataFrame, layer: Layer, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``UNSEEN_CARD_ALERTS`` equal to the streaks of unseen sends among every row read so far.

    A send is judged once the latest arrival is a day past it. So each micro-batch sums up
    anew the days of users that it brought events for, and those whose sends fell due
    since the batch before. Then it joins the streaks of just these users.
    """
    spark = sends.sparkSession
    logs = (SENDS_AND_VIEWS, SEND_DAYS, JUDGED_UNTIL)
    runs: list[str] = []

    def write(batch: DataFrame, run: str, batch_id: int) -> None:
        if not runs:
            runs.extend(log.run_of(spark, layer, f"{checkpoint}/{UNSEEN_CARD_ALERTS.table}") for log in logs)
        events_run, days_run, clock_run = runs
        new = by_day(batch).withColumn("day", F.col("day").cast("int"))
        SENDS_AND_VIEWS.append(layer, new, events_run, batch_id)
        events = SENDS_AND_VIEWS.rows(spark, layer, events_run)

        earlier = JUDGED_UNTIL.rows(spark, layer, clock_run).where(F.col("_batch") < batch_id)
        before = earlier.agg(F.max("judged_until")).first()[0]
        arrived = batch.agg(F.max(F.unix_seconds("loaded_at")) - SECONDS_PER_DAY).first()[0]
        until = max((t for t in (before, arrived) if t is not None), default=None)
        if until is None:  # no row has arrived yet
            return
        JUDGED_UNTIL.append(layer, spark.createDataFrame([(until,)], JUDGED_UNTIL.schema), clock_run, batch_id)

        touched = events.where(F.col("_batch") == batch_id)
        if before is not None:
            due = F.col("is_send") & (F.col("time") > before) & (F.col("time") <= until)
            days_due = F.col("day").between(before // SECONDS_PER_DAY, until // SECONDS_PER_DAY)
            touched = touched.unionByName(events.where(due & days_due))
        touched = touched.select("user_id", "day").distinct()
        days = [r["day"] for r in touched.select("day").distinct().collect()]  # the calendar's days, not rows
        # The batch's own events are of touched days, so only earlier ones are looked up.
        is_new = F.col("_batch") == batch_id
        known = events.where(~is_new & F.col("day").isin(days)).join(touched, ["user_id", "day"], "left_semi")
        history = events.where(is_new).unionByName(known.select(*events.columns)).drop("_batch")
        SEND_DAYS.append(layer, day_summaries(history, until), days_run, batch_id)

        users = touched.select("user_id").distinct()
        of_users = SEND_DAYS.current(spark, layer, days_run).join(users, "user_id", "left_semi")
        UNSEEN_CARD_ALERTS.append(layer, users.join(streaks(of_users), "user_id", "left"), run, batch_id)

    columns = ["id", "user_id", "time", "loaded_at"]
    both = sends.select(*columns, F.lit(True).alias("is_send")).unionByName(views.select(*columns, F.lit(False).alias("is_send")))
    return _start(both, layer, UNSEEN_CARD_ALERTS, checkpoint, available_now, write)


# ---- hourly windows ---------------------------------------------------------------------


def hourly_impressions_stream(impressions: DataFrame, window_seconds: int = 3600, allowed_lateness: int = 21600) -> DataFrame:
    """Per campaign and event-time window: distinct ids and distinct users of the counted rows.

    A row counts only when it arrived at most ``allowed_lateness`` seconds
    after its window closed. The rule is per row, so the result does not
    depend on arrival order or batching.
    """
    start = epoch_window_start("time", window_seconds)
    window_end_micros = (F.col("time") - F.pmod(F.col("time"), F.lit(window_seconds)) + F.lit(window_seconds)) * F.lit(
        MICROS_PER_SECOND
    )
    on_time = F.unix_micros("loaded_at") <= window_end_micros + F.lit(allowed_lateness * MICROS_PER_SECOND)
    counted = impressions.where(F.col("campaign_id").isNotNull() & on_time).select(
        "campaign_id", start.alias("window_start"), "id", "user_id"
    )
    items = F.explode(
        F.array(
            F.struct(F.lit("id").alias("kind"), F.col("id").alias("value")),
            F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("value")),
        )
    )
    distinct_items = (
        counted.select("campaign_id", "window_start", items.alias("item"))
        .select("campaign_id", "window_start", "item.kind", "item.value")
        .where(F.col("value").isNotNull())
        .dropDuplicates(["campaign_id", "window_start", "kind", "value"])
    )
    return distinct_items.groupBy("campaign_id", "window_start").agg(
        F.count(F.when(F.col("kind") == "id", F.lit(1))).alias("impressions"),
        F.count(F.when(F.col("kind") == "user", F.lit(1))).alias("viewers"),
    )


HOURLY_IMPRESSIONS = ChangeLog(
    "hourly_impressions",
    "campaign_id string, window_start timestamp, impressions bigint, viewers bigint",
    ("campaign_id", "window_start"),
)


def run_hourly_impressions(
    impressions: DataFrame, processed: Layer, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    return _start(hourly_impressions_stream(impressions), processed, HOURLY_IMPRESSIONS, checkpoint, available_now)


HOURLY_IMPRESSIONS_SQL = """
SELECT campaign_id, make_timestamp((time - ((time % 3600) + 3600) % 3600) * 1000000) AS window_start,
       count(DISTINCT id) AS impressions, count(DISTINCT user_id) AS viewers
FROM card_impressions
WHERE campaign_id IS NOT NULL
  AND epoch_us(loaded_at) <= (time - ((time % 3600) + 3600) % 3600 + 3600 + 21600) * 1000000
GROUP BY ALL
"""

DEDUPLICATED_IMPRESSIONS_SQL = (
    "SELECT DISTINCT ON (id) * REPLACE (timezone('UTC', loaded_at) AS loaded_at) FROM card_impressions"
)

# What each streaming job has stored, by the job's table.
LOGS = {
    "streaming_user_events": [USER_EVENTS],
    "streaming_campaign_reach": [CAMPAIGN_REACH],
    "streaming_send_profile": [SEND_PROFILE],
    "hourly_impressions": [HOURLY_IMPRESSIONS],
    "streaming_user_sessions": [USER_SESSIONS, SESSION_EVENTS],
    "streamed_click_delay": [CLICK_DELAYS, CARD_EVENTS],
    "unseen_card_alerts": [UNSEEN_CARD_ALERTS, SENDS_AND_VIEWS, SEND_DAYS, JUDGED_UNTIL],
}


def compact(spark: SparkSession, layer: Layer) -> None:
    """Shrink what the stopped streams of a layer have stored to its current rows, several logs at a time."""
    run_concurrently({log.table: partial(log.compact, spark, layer) for logs in LOGS.values() for log in logs})
