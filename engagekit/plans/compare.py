"""Before a release: which rows would change if development's tables replaced production's?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.operators.activity import union_all
from engagekit.plans.refresh import PROCESSED_TABLES
from engagekit.sources.catalog import PROCESSED, RAW, Environment, Layer
from engagekit.sources.feeds import RAW_TABLES

DEVELOPMENT, PRODUCTION = "development", "production"


def differing_rows(development: DataFrame, production: DataFrame) -> DataFrame:
    """Rows that one side holds more often: ``environment`` names it, and ``copies`` says how many more.

    NULL equals NULL. Both sides are grouped on the whole row, in one shuffle.
    """
    columns = development.columns
    sides = [df.select(*columns, F.lit(n).alias("_side")) for df, n in ((development, 1), (production, -1))]
    excess = union_all(sides).groupBy(*columns).agg(F.sum("_side").alias("copies")).where(F.col("copies") != 0)
    side = F.when(F.col("copies") > 0, F.lit(DEVELOPMENT)).otherwise(F.lit(PRODUCTION))
    return excess.select(*columns, side.alias("environment"), F.abs("copies").alias("copies"))


def compare_environments(spark: SparkSession, development: Environment, production: Environment, report: Layer) -> DataFrame:
    """Compare the raw and processed tables of two environments, which stay as they are.

    Writes the differing rows of each table as ``<table>_differences`` to
    ``report``, and returns how many rows are the same and how many are not.
    """
    tables = {t: RAW for t in RAW_TABLES.values()} | {t: PROCESSED for t in PROCESSED_TABLES}
    ours = {t: development.layer(layer).read(spark, t) for t, layer in tables.items()}
    report.overwrite_all(
        spark, {f"{t}_differences": differing_rows(df, production.layer(tables[t]).read(spark, t)) for t, df in ours.items()}
    )

    def only(environment: str):
        copies = F.sum(F.when(F.col("environment") == environment, F.col("copies")))
        return F.coalesce(copies, F.lit(0).cast("bigint")).alias(f"only_{environment}")

    parts = []
    for table, layer in tables.items():
        total = ours[table].select(F.count(F.lit(1))).scalar()
        counts = report.read(spark, f"{table}_differences").agg(only(DEVELOPMENT), only(PRODUCTION))
        same = (total - F.col(f"only_{DEVELOPMENT}")).alias("same_rows")
        parts.append(counts.select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), same, *counts.columns))
    return union_all(parts)
