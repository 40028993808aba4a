"""Users who asked to be erased: remembered beside the raw tables, and left out whenever feeds are landed."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.sources.catalog import Layer

# Each erased user's id, once without and once with each customer id seen beside it.
ERASED_USERS = "erased_users"


def _customer_ids(feeds: Mapping[str, DataFrame], users: DataFrame) -> DataFrame:
    """(user_id, external_user_id) of the users, as far as the feeds show them together."""
    found = [df.select("user_id", "external_user_id") for df in feeds.values() if "external_user_id" in df.columns]
    if not found:
        return users.select("user_id", F.lit(None).cast("string").alias("external_user_id")).limit(0)
    pairs = reduce(DataFrame.unionByName, found).where(F.col("external_user_id").isNotNull()).distinct()
    return pairs.join(users, "user_id", "left_semi")


def remember(spark: SparkSession, feeds: Mapping[str, DataFrame], requests: DataFrame, raw: Layer) -> None:
    """Add the requests' ``user_id`` values to the erased users; those already there are not added again."""
    users = requests.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    rows = users.withColumn("external_user_id", F.lit(None).cast("string")).unionByName(_customer_ids(feeds, users))
    stored = raw.find(spark, ERASED_USERS)
    new = (rows if stored is None else rows.subtract(stored)).checkpoint()
    if not new.isEmpty():
        raw.write_increment(spark, new, ERASED_USERS, uuid4().hex)


def without_erased(spark: SparkSession, feeds: Mapping[str, DataFrame], raw: Layer) -> dict[str, DataFrame]:
    """The feeds without the rows of erased users.

    A row is theirs if it has their user id, or no user id but a customer id that occurs
    beside theirs. Customer ids that appear only after the request count too.
    """
    erased = raw.find(spark, ERASED_USERS)
    if erased is None:
        return dict(feeds)
    users = erased.select("user_id").distinct()
    pairs = erased.where(F.col("external_user_id").isNotNull()).unionByName(_customer_ids(feeds, users))
    known, unknown = F.lit(True).alias("_known"), F.lit(False).alias("_known")
    ids = users.select(known, F.col("user_id").alias("_id")).unionByName(pairs.select(unknown, F.col("external_user_id").alias("_id")))
    # Stored once for all feeds; a plain table also lets Spark split a feed's hot keys.
    ids = ids.distinct().checkpoint()

    def kept(df: DataFrame) -> DataFrame:
        customer = F.col("external_user_id") if "external_user_id" in df.columns else F.lit(None)
        keyed = df.withColumns({"_known": F.col("user_id").isNotNull(), "_id": F.coalesce("user_id", customer)})
        return keyed.join(ids, ["_known", "_id"], "left_anti").select(*df.columns)

    return {feed: kept(df) for feed, df in feeds.items()}
