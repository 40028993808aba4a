"""Session-level settings the jobs read: shared folders and recommended confs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a deployment should carry. AQE re-plans shuffles at runtime
# (coalescing small partitions, splitting skewed join partitions) and UTC
# keeps every date derived from epoch seconds independent of the host.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Sketches are kept for each group in a hash map, rather than sorting the rows from 128 groups on.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
}

# Sizing for a large cluster (about 100 TB of feeds, 1000 executors): start
# shuffles wide and let AQE coalesce them towards the advisory size, so no
# reducer holds more than a few hundred MB; split input into 512 MB scan
# tasks; keep shuffle files and cached blocks alive when executors are
# decommissioned or lost; keep large streaming state in RocksDB.
CLUSTER_CONF = {
    **RECOMMENDED_CONF,
    "spark.sql.shuffle.partitions": "16000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.decommission.enabled": "true",
    "spark.storage.decommission.enabled": "true",
    "spark.storage.decommission.shuffleBlocks.enabled": "true",
    "spark.shuffle.service.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below this folder,
    so that a lost executor can be replaced without losing progress.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/engagekit/{purpose}-{uuid.uuid4().hex[:12]}"


# Streaming applications need far fewer shuffle partitions: each is a state
# store that every micro-batch commits. Their number stays fixed for the life
# of a checkpoint.
STREAMING_CONF = {**CLUSTER_CONF, "spark.sql.shuffle.partitions": "1000"}
