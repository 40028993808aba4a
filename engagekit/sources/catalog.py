"""Named tables in layers (raw, processed) per environment (dev, prod).

Tables are external Parquet tables registered in the session catalog under
``<env>_<layer>.<table>``, each at an explicit path below the layer's
location. Writing replaces a table whole. An increment adds a folder of files
inside the table's folder, which a retry replaces. Reading by name registers
a table that exists on storage but not yet in this catalog, so a new
application can pick up tables an earlier one wrote.

A table that is added up from increments keeps them in a table of its own, its
parts, and is replaced by their sum. Whoever else replaces the table ends its parts.

A replacement is not atomic: a write that fails part-way leaves the table
incomplete, and the next successful replacement repairs it. Jobs therefore
validate their inputs before the first write.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Environment name -> prefix of its databases.
ENVIRONMENTS = {"local": "dev", "production": "prod"}
RAW = "raw"
PROCESSED = "processed"


class UnknownEnvironmentError(ValueError):
    """An environment name outside ENVIRONMENTS."""


def run_concurrently(tasks: Mapping[str, Callable[[], object]], max_workers: int = 8) -> dict[str, object]:
    """Run independent Spark actions from a small thread pool; raise the first failure."""
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


@dataclass(frozen=True)
class Layer:
    """One database of tables, stored below ``location``."""

    database: str
    location: str

    def qualified(self, table: str) -> str:
        return f"{self.database}.{table}"

    def path(self, table: str) -> str:
        return f"{self.location.rstrip('/')}/{table}"

    def ensure(self, spark: SparkSession) -> None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.location}'")

    def exists(self, spark: SparkSession, table: str) -> bool:
        return spark.catalog.tableExists(self.qualified(table))

    @staticmethod
    def parts(table: str) -> str:
        """The name of the table of increments that ``table`` is added up from, if it is."""
        return f"{table}_parts"

    def find(self, spark: SparkSession, table: str) -> DataFrame | None:
        """The whole table as it is now, or nothing if there is none."""
        self._register_if_stored(spark, table)
        return spark.table(self.qualified(table)) if self.exists(spark, table) else None

    def overwrite(self, spark: SparkSession, df: DataFrame, table: str, keep_parts: bool = False) -> None:
        """Create ``table`` or replace its whole contents with ``df``.

        Parts that it was added up from end with the old contents, unless ``df`` is their sum.
        """
        self.ensure(spark)
        if not keep_parts and (parts := self.find(spark, self.parts(table))) is not None:
            self.overwrite(spark, spark.createDataFrame([], parts.schema), self.parts(table), keep_parts=True)
        (
            df.write.mode("overwrite")
            .format("parquet")
            .option("path", self.path(table))
            .option("recursiveFileLookup", "true")
            .saveAsTable(self.qualified(table))
        )

    def write_increment(self, spark: SparkSession, df: DataFrame, table: str, increment: str) -> None:
        """Add ``df`` to ``table`` as the increment named ``increment``.

        The rows go to their own folder inside the table's folder, written
        with overwrite: repeating an increment (a retry after a failure)
        replaces it rather than adding its rows twice. Tables read files in
        nested folders, so an increment is part of the table once written.
        """
        self.ensure(spark)
        self._register_if_stored(spark, table)
        if not self.exists(spark, table):
            self.overwrite(spark, spark.createDataFrame([], df.schema), table)
        df.write.mode("overwrite").parquet(f"{self.path(table)}/increment-{increment}")
        spark.catalog.refreshTable(self.qualified(table))

    def overwrite_all(self, spark: SparkSession, frames: Mapping[str, DataFrame]) -> None:
        """Replace several tables, submitting the independent writes concurrently.

        Spark schedules jobs from several threads side by side, so the last
        tasks of one write overlap with the next write instead of idling
        the cluster. Every write is attempted; the first failure is raised.
        """
        self.ensure(spark)
        run_concurrently({t: (lambda t=t, df=df: self.overwrite(spark, df, t)) for t, df in frames.items()})

    def register(self, spark: SparkSession, table: str) -> None:
        """Point the catalog name at files written to this table's path."""
        self._register_if_stored(spark, table)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """The whole table, as it is now."""
        self._register_if_stored(spark, table)
        return spark.table(self.qualified(table))

    def drop(self, spark: SparkSession, table: str) -> None:
        """Forget the registration; the files stay where they are."""
        spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")

    def _registered_location(self, spark: SparkSession, table: str) -> str | None:
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}").where("col_name = 'Location'").collect()
        return rows[0]["data_type"] if rows else None

    def _register_if_stored(self, spark: SparkSession, table: str) -> None:
        """Make the catalog name point at this layer's path for ``table``."""
        if self.exists(spark, table):
            location = (self._registered_location(spark, table) or "").removeprefix("file:")
            if location.rstrip("/") == self.path(table).removeprefix("file:").rstrip("/"):
                spark.catalog.refreshTable(self.qualified(table))
                return
            self.drop(spark, table)  # registered elsewhere; the files there stay
        try:
            spark.read.parquet(self.path(table)).schema
        except AnalysisException:
            return  # nothing stored there yet
        self.ensure(spark)
        spark.catalog.createTable(
            self.qualified(table), path=self.path(table), source="parquet", recursiveFileLookup="true"
        )


@dataclass(frozen=True)
class Environment:
    """The raw and processed layers of one environment."""

    name: str
    raw: Layer
    processed: Layer

    def layer(self, name: str) -> Layer:
        return {RAW: self.raw, PROCESSED: self.processed}[name]


def environment(name: str, root: str) -> Environment:
    """Layers of environment ``name`` ('local' or 'production') below ``root``."""
    if name not in ENVIRONMENTS:
        raise UnknownEnvironmentError(
            f"unknown environment {name!r}; expected one of {sorted(ENVIRONMENTS)}"
        )
    prefix = ENVIRONMENTS[name]
    root = root.rstrip("/")
    return Environment(
        name,
        Layer(f"{prefix}_{RAW}", f"{root}/{prefix}_{RAW}"),
        Layer(f"{prefix}_{PROCESSED}", f"{root}/{prefix}_{PROCESSED}"),
    )
