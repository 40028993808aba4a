"""Tables that streams keep current: logs of changed rows, of which the newest count.

A micro-batch appends the rows it changed, with their full current values, in a
folder named after the run and the batch. Nothing already written is touched, so a
stop at any point loses nothing, and a replayed batch writes its own folder again.
Readers of the log keep the rows of the newest batch for each key. ``publish`` writes
them as the plain table that others read by name.

A run belongs to a stream's checkpoint, by the id that Spark stores in it. Which runs
there are, and in which order they began, is written down once, so restarts and
copied checkpoints go on where they were. With a new checkpoint a stream starts over,
and rows of earlier runs no longer count.

The log grows with every change. ``compact`` starts a new run of the same checkpoint
from the current rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.sources.catalog import Layer

_BATCH = "_batch"
# The batch of the rows that a compacted run starts from, before all others.
_START = -1


@dataclass(frozen=True)
class ChangeLog:
    """The log behind ``table``.

    ``key`` holds SQL expressions that identify what a batch replaces; nulls are equal.
    ``split_by`` names a column by whose values the files are stored apart. The table
    holds ``result`` of the log's current rows.
    """

    table: str
    schema: str
    key: Sequence[str]
    split_by: str | None = None
    result: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def _folder(self, layer: Layer, run: str) -> str:
        return f"{layer.path(self.table)}_log/run-{run}"

    def _runs(self, spark: SparkSession, layer: Layer) -> list[str]:
        """Every run, the latest first. Their names are a number and the checkpoint's id."""
        try:
            rows = spark.read.parquet(f"{layer.path(self.table)}_runs").collect()
        except AnalysisException:
            return []
        return sorted((r["run"] for r in rows), reverse=True)

    def _next(self, runs: Sequence[str], checkpoint_id: str) -> str:
        return f"{int(runs[0][:8]) + 1 if runs else 0:08}-{checkpoint_id}"

    def _begin(self, spark: SparkSession, layer: Layer, run: str) -> None:
        row = spark.createDataFrame([(run,)], "run string").coalesce(1)
        row.write.mode("append").parquet(f"{layer.path(self.table)}_runs")

    def run_of(self, spark: SparkSession, layer: Layer, checkpoint: str) -> str:
        """The run that a checkpoint folder's stream writes to; the first time, a new one."""
        # Spark writes this file once, before the first batch.
        file = spark.read.format("binaryFile").load(f"{checkpoint}/metadata")
        checkpoint_id = file.select(F.get_json_object(F.col("content").cast("string"), "$.id")).first()[0]
        runs = self._runs(spark, layer)
        for run in runs:
            if run[9:] == checkpoint_id:
                return run
        run = self._next(runs, checkpoint_id)
        self._begin(spark, layer, run)
        return run

    def append(self, layer: Layer, rows: DataFrame, run: str, batch_id: int) -> None:
        """Write a batch's rows; the number of files follows the amount of data and of ``split_by`` values."""
        together = [F.col(self.split_by)] if self.split_by else []
        writer = rows.hint("rebalance", *together).write.mode("overwrite")
        writer = writer.partitionBy(self.split_by) if self.split_by else writer
        writer.parquet(f"{self._folder(layer, run)}/{_BATCH}={batch_id}")

    def rows(self, spark: SparkSession, layer: Layer, run: str | None = None) -> DataFrame:
        """All rows logged in a run, by default the latest, with their batch."""
        runs = self._runs(spark, layer)
        try:
            return spark.read.parquet(self._folder(layer, runs[0] if run is None else run))
        except (AnalysisException, IndexError):  # nothing logged yet
            return spark.createDataFrame([], f"{self.schema}, {_BATCH} int")

    def current(self, spark: SparkSession, layer: Layer, run: str | None = None) -> DataFrame:
        """The logged rows of a run, by default the latest, as of its last batch."""
        last = F.max(_BATCH).over(Window.partitionBy(*[F.expr(k) for k in self.key]))
        rows = self.rows(spark, layer, run).withColumn("_last", last)
        return rows.where(F.col(_BATCH) == F.col("_last")).drop(_BATCH, "_last")

    def publish(self, spark: SparkSession, layer: Layer) -> DataFrame:
        """Replace the table by what the log holds now, and return it."""
        layer.overwrite(spark, self.result(self.current(spark, layer)), self.table)
        return layer.read(spark, self.table)

    def compact(self, spark: SparkSession, layer: Layer) -> None:
        """Store the current rows alone, and empty the run they come from; the stream must not be running.

        The checkpoint then goes on from the new run. Until the new run is complete the
        old one stays in use, so a stop loses nothing and the next compaction finishes the job.
        """
        runs = self._runs(spark, layer)
        if not runs:
            return
        checkpoint_id, rows = runs[0][9:], self.current(spark, layer)
        new = self._next(runs, checkpoint_id)
        self.append(layer, rows, new, _START)
        self._begin(spark, layer, new)
        for old in runs:
            if old[9:] == checkpoint_id and not self.rows(spark, layer, old).isEmpty():
                spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(self._folder(layer, old))
