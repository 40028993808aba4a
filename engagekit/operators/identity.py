"""Identity graphs: users linked through the devices they share.

Connected components are found with the alternating large-star / small-star
rounds of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014), written as DataFrame aggregations and joins. A device shared by
many users adds one edge per user (to the device's least user), never one
per pair of users. Each round's edge set is written
with ``checkpoint()`` to the shared checkpoint folder, which bounds the
plan's lineage and lets a lost executor resume from the last round.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _undirected(edges: DataFrame) -> DataFrame:
    """Both orientations of every edge, as (u, v)."""
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _canonical(df: DataFrame, x: str, y: str) -> DataFrame:
    """Edges as (a, b) with a < b, without self-loops or repeats."""
    return (
        df.where(F.col(x) != F.col(y))
        .select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
        .distinct()
    )


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the least node of u's neighbourhood."""
    both = _undirected(edges)
    least = both.groupBy("u").agg(F.min("v").alias("mv")).select(
        "u", F.least("u", "mv").alias("m")
    )
    return _canonical(both.where(F.col("v") > F.col("u")).join(least, "u").select("v", "m"), "v", "m")


def small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the least of them."""
    # (a, b) with a < b: from b's side, a is a smaller neighbour.
    least = edges.groupBy("b").agg(F.min("a").alias("m"))
    spokes = edges.join(least, "b").select(F.col("a").alias("x"), F.col("m").alias("y"))
    centre = least.select(F.col("b").alias("x"), F.col("m").alias("y"))
    return _canonical(spokes.unionByName(centre), "x", "y")


def _same(a: DataFrame, b: DataFrame) -> bool:
    """Equal edge sets (both hold distinct edges): no edge appears in only one."""
    both = a.unionByName(b).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    return both.where(F.col("n") == 1).isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """(node, label): label is the least node of the node's connected component.

    ``edges`` holds undirected edges as columns ``a`` and ``b``.
    """
    current = _canonical(edges, "a", "b").checkpoint()
    while True:  # every round that changes the edges brings them closer to stars
        nxt = small_star(large_star(current)).checkpoint()
        if _same(nxt, current):
            break
        current = nxt
    # The edges now form stars around each component's least node.
    both = _undirected(current)
    return both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("label")).withColumnRenamed("u", "node")


def device_user_clusters(frames: Sequence[DataFrame]) -> DataFrame:
    """Per user seen with a device: the least user id of its cluster, and the cluster's size.

    Each device is first contracted to its least user: every user of the
    device is linked to that user (one edge per user, never one per pair),
    which leaves a user-only graph with half the hops of the user-device
    graph, so the component rounds converge sooner. Users whose devices are
    all their own have no edge and form clusters of one.
    """
    pairs = (
        reduce(lambda x, y: x.unionByName(y), [df.select("user_id", "device_id") for df in frames])
        .where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
        .distinct()
        .checkpoint()
    )
    least_user = pairs.groupBy("device_id").agg(F.min("user_id").alias("b"))
    edges = pairs.join(least_user, "device_id").select(F.col("user_id").alias("a"), "b")
    labels = components(edges)
    users = pairs.select("user_id").distinct()
    clustered = users.join(labels, users["user_id"] == labels["node"], "left").select(
        "user_id", F.coalesce(F.col("label"), F.col("user_id")).alias("cluster_id")
    )
    sizes = clustered.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clustered.join(sizes, "cluster_id").select("user_id", "cluster_id", "cluster_size")
