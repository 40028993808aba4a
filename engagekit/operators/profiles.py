"""Single-row profiles: row counts, distinct counts and extremes.

A profile is one global aggregate, so it always returns exactly one row:
on empty input the counts are 0 and the extremes NULL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.operators.rollups import USER_EVENTS_SQL


def profile(
    df: DataFrame,
    row_count: str = "row_count",
    distinct: Mapping[str, str] | None = None,
    maximum: Mapping[str, str] | None = None,
    minimum: Mapping[str, str] | None = None,
    approximate: bool = False,
) -> DataFrame:
    """One row: the row count, then distinct counts, then maxima and minima.

    Each mapping goes from output name to input column. Distinct counts skip
    NULLs. With ``approximate`` they are HyperLogLog sketch estimates (see
    ``sketch_distinct``), which need no shuffle of the values.
    """
    aggs = [F.count(F.lit(1)).alias(row_count)]
    for name, c in (distinct or {}).items():
        if approximate:
            aggs.append(sketch_distinct(c).alias(name))
        else:
            aggs.append(F.count_distinct(F.col(c)).alias(name))
    aggs += [F.max(c).alias(name) for name, c in (maximum or {}).items()]
    aggs += [F.min(c).alias(name) for name, c in (minimum or {}).items()]
    return df.agg(*aggs)


# log2 of the HyperLogLog sketch's bucket count: 2^16 buckets give a
# relative standard error of about 0.4 %, exact counts for small sets.
SKETCH_LG_K = 16


def sketch_distinct(c, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated distinct non-null values: a mergeable HyperLogLog sketch.

    Each task builds one compact sketch per group (a few bytes for small
    groups, at most a few tens of KB), and only the sketches are shuffled
    and merged, so the cost does not grow with the number of distinct values.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("bigint")


def send_profile(sends: DataFrame, approximate: bool = False) -> DataFrame:
    """Rows, distinct users and distinct devices of the source send feed."""
    return profile(
        sends,
        distinct={"unique_user_count": "user_id", "unique_device_id": "device_id"},
        approximate=approximate,
    )


def user_table_profile(user_events: DataFrame) -> DataFrame:
    """Rows and distinct users of the per-user table, with its click range."""
    return profile(
        user_events,
        distinct={"unique_user_count": "user_id"},
        maximum={"user_max_clicks": "number_clicks"},
        minimum={"user_min_clicks": "number_clicks"},
    )


SEND_FEED_PROFILE_SQL = """
SELECT count(*) AS row_count, count(DISTINCT user_id) AS unique_user_count,
       count(DISTINCT device_id) AS unique_device_id
FROM card_sends
"""

USER_EVENTS_PROFILE_SQL = f"""
SELECT count(*) AS row_count, count(DISTINCT user_id) AS unique_user_count,
       max(number_clicks) AS user_max_clicks, min(number_clicks) AS user_min_clicks
FROM ({USER_EVENTS_SQL})
"""
