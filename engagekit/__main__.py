"""Run the weekly refresh as a batch application.

    spark-submit --py-files engagekit.zip engagekit/__main__.py \\
        --source /data/exports/latest --env production --warehouse /data/warehouse

(or ``python -m engagekit ...`` with PySpark installed). Prints the profile
metrics; exits non-zero when a feed lacks a column or the campaign scores
cannot be scaled, after publishing what could be published.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from engagekit.config import RECOMMENDED_CONF
from engagekit.plans import jobs
from engagekit.sources.catalog import ENVIRONMENTS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="engagekit", description=__doc__.splitlines()[0])
    parser.add_argument("--source", required=True, help="folder holding <feed>.parquet for each feed")
    parser.add_argument("--env", default="local", choices=sorted(ENVIRONMENTS))
    parser.add_argument("--warehouse", required=True, help="folder below which the layers' tables live")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("engagekit-refresh")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    try:
        metrics = jobs.full_refresh(spark, args.source, env=args.env, warehouse=args.warehouse)
        for row in metrics.collect():
            print(f"{row['profile']}\t{row['metric']}\t{row['value']}")
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
