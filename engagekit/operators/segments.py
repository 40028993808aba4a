"""Groups of users who engage alike."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.operators.rollups import USER_COUNT_COLUMNS

SEGMENTS = 6
# The search ends once so small a share of the users is nearer to another segment's centre.
MISPLACED = 0.002
# Distances closer than this are equal.
EQUAL = 1e-9


def _plain_split(users: DataFrame, parts: int) -> list[list[float]]:
    """Centres of ``parts`` equal parts of the users, in order of their total and id.

    The sort leaves every partition of users in order, so five row ids cut the whole order.
    """
    ordered = users.orderBy("total", "user_id").withColumn("at", F.monotonically_increasing_id()).checkpoint()
    # The upper bits of a row id number its partition, the lower 33 its row.
    sizes = sorted(tuple(r) for r in ordered.groupBy(F.shiftright("at", 33)).count().collect())
    size, longer = divmod(sum(n for _, n in sizes), parts)
    part = F.lit(0)
    for cut in (p * size + min(p, longer) for p in range(1, parts)):
        for partition, n in sizes:
            if cut < n:
                part += (F.col("at") >= (partition << 33) + cut).cast("int")
                break
            cut -= n
    means = ordered.groupBy(part).agg(*[F.avg(F.log1p(c)) for c in USER_COUNT_COLUMNS])
    return [list(r)[1:] for r in means.collect()]


def _distances(points: pd.DataFrame, centres: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
    """The points' coordinates, and their squared distances to each centre."""
    at = np.log1p(points[list(USER_COUNT_COLUMNS)].to_numpy(float))
    return at, ((at[:, None] - np.reshape(centres, (-1, at.shape[1]))) ** 2).sum(axis=2)


def _nearest(points: DataFrame, centres: list[list[float]], placed: list[list[float]]) -> list[dict]:
    """For each centre that is nearest to any point: its users' mean point and total, and its farthest point.

    ``misplaced`` counts the users who are no longer in the segment that ``placed`` put them in.
    """

    def sums(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at, far = _distances(batch, centres)
            near, n, rows = far.argmin(axis=1), batch["n"].to_numpy(float), np.arange(len(batch))
            moved = np.zeros(len(batch), bool)
            if len(placed) == len(centres):
                moved = far[rows, _distances(batch, placed)[1].argmin(axis=1)] > far[rows, near] + EQUAL
            yield pd.DataFrame(
                {
                    "segment": near, "n": n, "total": batch["total"] * n, "misplaced": n * moved, "far": far[rows, near],
                    "point": list(at), **{f"x{i}": at[:, i] * n for i in range(at.shape[1])},
                }
            )

    xs = [f"x{i}" for i in range(len(USER_COUNT_COLUMNS))]
    numbers = ", ".join(f"{c} double" for c in ("n", "total", "misplaced", "far", *xs))
    found = points.mapInPandas(sums, f"segment int, {numbers}, point array<double>").groupBy("segment").agg(
        F.array(*[F.sum(x) / F.sum("n") for x in xs]).alias("centre"), (F.sum("total") / F.sum("n")).alias("total"),
        F.sum("misplaced").alias("misplaced"), F.max("far").alias("far"), F.max_by("point", "far").alias("farthest"),
    )
    return sorted((r.asDict() for r in found.collect()), key=lambda r: r["segment"])


def user_segments(users: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """(user_id, segment): users by the logarithms of their four counts, the least active segment first.

    ``users`` has one row for each user and no null counts. Starting from equal parts by
    total count, the centres move to the means of the users nearest to them until hardly
    anybody changes segment, so the segments are never looser than those parts. Users with
    equal counts are one weighted point. Only the centres come to the driver.
    """
    total = sum((F.col(c) for c in USER_COUNT_COLUMNS), F.lit(0))
    users = users.select("user_id", *USER_COUNT_COLUMNS, total.alias("total"))
    points = users.groupBy(*USER_COUNT_COLUMNS, "total").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    few = points.limit(segments + 1).toPandas()
    if few.empty:
        return users.select("user_id", F.lit(None).cast("int").alias("segment"))
    if len(few) <= segments:
        segments, centres = len(few), _distances(few, [])[0].tolist()
    else:
        centres = _plain_split(users, segments)
    everybody = points.agg(F.sum("n")).first()[0]
    placed, totals = [], []  # the centres that users were last placed by, and their mean totals
    while True:
        found = _nearest(points, centres, placed)
        if len(totals) == segments == len(centres) and sum(r["misplaced"] for r in found) <= MISPLACED * everybody:
            break
        placed, totals = centres, [r["total"] for r in found]
        centres = [r["centre"] for r in found]
        # A segment that nobody is nearest to starts again at the point farthest from its centre.
        spread = sorted((r for r in found if r["far"] > EQUAL), key=lambda r: -r["far"])
        centres += [r["farthest"] for r in spread[: segments - len(found)]]
    numbers = np.argsort(np.argsort(totals)) + 1

    def place(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"user_id": batch["user_id"], "segment": numbers[_distances(batch, placed)[1].argmin(axis=1)]})

    return users.mapInPandas(place, "user_id string, segment int")
