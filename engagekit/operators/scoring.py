"""Campaign popularity: a weighted score, its global bounds, min-max scaling.

The bounds are one global aggregate. They enter the scaled plan as a scalar
subquery (computed once, inlined as a value), so every row keeps its own
task; nothing is gathered onto one partition and no join is needed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.operators.rollups import CAMPAIGN_REACH_SQL

# Points per distinct clicking user and per distinct viewing user.
POPULARITY_WEIGHTS = {"num_clicks": 2, "num_impressions": 1}


def weighted_score(
    df: DataFrame, weights: Mapping[str, int] = POPULARITY_WEIGHTS, name: str = "popularity"
) -> DataFrame:
    """Append ``sum(weight * column)``; NULL when any weighted column is NULL."""
    terms = [F.col(c) * F.lit(w) for c, w in weights.items()]
    score = terms[0]
    for t in terms[1:]:
        score = score + t
    return df.withColumn(name, score.cast("bigint"))


def bounds(df: DataFrame, column: str = "popularity") -> DataFrame:
    """One row: least and greatest non-null value of ``column``."""
    return df.agg(
        F.min(column).alias(f"min_{column}"),
        F.max(column).alias(f"max_{column}"),
    )


def scale_expr(value: Column, lo: Column, hi: Column, low: float = 1.0, high: float = 100.0) -> Column:
    """``low + (value - lo) * ((high - low) / (hi - lo))`` in double precision.

    The factor is computed first, then multiplied; no clamping. A zero or
    missing range gives NULL.
    """
    factor = F.try_divide(F.lit(float(high - low)), (hi - lo).cast("double"))
    return F.lit(float(low)) + (value - lo).cast("double") * factor


def min_max_scale(
    df: DataFrame,
    column: str = "popularity",
    name: str | None = None,
    low: float = 1.0,
    high: float = 100.0,
) -> DataFrame:
    """Append ``column`` min-max scaled to [low, high] over the whole frame."""
    name = name or f"scaled_{column}"
    b = df.select(F.struct(F.min(column).alias("lo"), F.max(column).alias("hi"))).scalar()
    return df.withColumn(name, scale_expr(F.col(column), b["lo"], b["hi"], low, high))


def scale_with_bounds(
    df: DataFrame, column: str, lo: int, hi: int, name: str | None = None, low: float = 1.0, high: float = 100.0
) -> DataFrame:
    """As ``min_max_scale`` with bounds already known (for example, checked)."""
    name = name or f"scaled_{column}"
    return df.withColumn(
        name, scale_expr(F.col(column), F.lit(lo).cast("bigint"), F.lit(hi).cast("bigint"), low, high)
    )


class DegenerateRangeError(ValueError):
    """No score, or all scores equal: scaling is undefined."""


def check_range(lo, hi) -> None:
    """Raise before publishing when the scores cannot be scaled."""
    if lo is None or hi is None:
        raise DegenerateRangeError("no campaign has a popularity score")
    if lo == hi:
        raise DegenerateRangeError(f"every popularity score equals {lo}")


def popularity(reach: DataFrame) -> DataFrame:
    """Campaign reach plus its popularity score."""
    return weighted_score(reach)


def top_ranked(df: DataFrame, column: str, n: int = 10, rank_name: str = "rank") -> DataFrame:
    """Rows whose competition rank by ``column`` (descending) is at most ``n``.

    Ties at the cut are all kept. The rank is computed exactly without
    gathering every row into one task: each row's rank is 1 plus the number
    of rows with a strictly greater value, so only the distinct values are
    ranked, after a per-value count. The distinct values of a score are few
    (bounded by the score's range), and only the top ``n`` of them can
    qualify.
    """
    scored = df.where(F.col(column).isNotNull())
    per_value = scored.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    # Only the n greatest distinct values can have rank <= n.
    top_values = per_value.orderBy(F.col(column).desc()).limit(n)
    ahead = F.sum("_n").over(
        Window.orderBy(F.col(column).desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = top_values.withColumn(rank_name, (F.coalesce(ahead, F.lit(0)) + F.lit(1)).cast("bigint"))
    ranked = ranked.where(F.col(rank_name) <= F.lit(n)).drop("_n")
    return scored.join(F.broadcast(ranked), column)


# Equivalent SQL (DuckDB dialect) over the source feeds (popularity from the reach join).
POPULARITY_SCORE_SQL = f"""
SELECT campaign_id, num_clicks, num_impressions,
       2 * num_clicks + num_impressions AS popularity
FROM ({CAMPAIGN_REACH_SQL})
"""

POPULARITY_BOUNDS_SQL = f"""
SELECT min(popularity) AS min_popularity, max(popularity) AS max_popularity
FROM ({POPULARITY_SCORE_SQL})
"""

POPULARITY_SCALED_SQL = f"""
WITH s AS ({POPULARITY_SCORE_SQL}),
     b AS (SELECT min(popularity) AS lo, max(popularity) AS hi FROM s)
SELECT s.campaign_id, s.num_clicks, s.num_impressions, s.popularity,
       CASE WHEN b.hi = b.lo THEN NULL
            ELSE 1.0::DOUBLE + (s.popularity - b.lo) * (99.0::DOUBLE / (b.hi - b.lo)) END
         AS scaled_popularity
FROM s, b
"""

TOP_CAMPAIGNS_SQL = f"""
WITH s AS ({POPULARITY_SCALED_SQL}),
     r AS (SELECT campaign_id, popularity, scaled_popularity,
                  rank() OVER (ORDER BY popularity DESC) AS rank
           FROM s WHERE scaled_popularity IS NOT NULL)
SELECT campaign_id, popularity, scaled_popularity, rank FROM r WHERE rank <= 10
"""

CAMPAIGN_POPULARITY_NAMED_SQL = f"""
SELECT s.campaign_id, c.campaign_name, s.popularity, s.scaled_popularity
FROM ({POPULARITY_SCALED_SQL}) s LEFT JOIN campaigns c USING (campaign_id)
"""

WORKSPACE_POPULARITY_SQL = f"""
WITH s AS (SELECT x.*, c.app_group_id FROM ({POPULARITY_SCORE_SQL}) x LEFT JOIN campaigns c USING (campaign_id)),
     b AS (SELECT app_group_id, min(popularity) AS lo, max(popularity) AS hi FROM s GROUP BY app_group_id)
SELECT s.app_group_id, s.campaign_id, s.popularity,
       CASE WHEN b.hi = b.lo THEN NULL
            ELSE 1.0::DOUBLE + (s.popularity - b.lo) * (99.0::DOUBLE / (b.hi - b.lo)) END
         AS workspace_scaled_popularity
FROM s LEFT JOIN b ON s.app_group_id IS NOT DISTINCT FROM b.app_group_id
"""
