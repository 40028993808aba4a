"""How much the audiences of campaigns overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audience_overlap(impressions: DataFrame) -> DataFrame:
    """For every two campaigns with a common viewer: users who saw both, users who saw either, and the ratio.

    Each user becomes the sorted list of campaigns they saw, at most the
    catalogue, and users with the same list are counted together. Pairs are
    formed from these lists and summed before the shuffle, so what is shuffled
    is bounded by the pairs of campaigns, not by the users.
    """
    seen = impressions.where(F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull())
    lists = seen.groupBy("user_id").agg(F.sort_array(F.collect_set("campaign_id")).alias("_seen"))
    alike = lists.groupBy("_seen").agg(F.count(F.lit(1)).alias("_users"))
    # A campaign paired with itself gives its own viewers.
    firsts = alike.select("_users", "_seen", F.posexplode("_seen").alias("_at", "campaign_a"))
    rest = F.slice("_seen", F.col("_at") + 1, F.size("_seen"))
    pairs = firsts.select("_users", "campaign_a", F.explode(rest).alias("campaign_b"))
    shared = pairs.groupBy("campaign_a", "campaign_b").agg(F.sum("_users").alias("shared_viewers")).checkpoint()
    own = shared.where(F.col("campaign_a") == F.col("campaign_b"))
    viewers_a = own.select("campaign_a", F.col("shared_viewers").alias("_a"))
    viewers_b = own.select("campaign_b", F.col("shared_viewers").alias("_b"))
    both = shared.where(F.col("campaign_a") != F.col("campaign_b")).join(viewers_a, "campaign_a").join(viewers_b, "campaign_b")
    either = F.col("_a") + F.col("_b") - F.col("shared_viewers")
    return both.select(
        "campaign_a", "campaign_b", "shared_viewers", either.alias("either_viewers"), (F.col("shared_viewers") / either).alias("overlap")
    )


AUDIENCE_OVERLAP_SQL = """
WITH v AS (SELECT DISTINCT campaign_id, user_id FROM card_impressions WHERE campaign_id IS NOT NULL AND user_id IS NOT NULL),
     n AS (SELECT campaign_id, count(*) AS viewers FROM v GROUP BY 1),
     s AS (SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared_viewers
           FROM v AS a JOIN v AS b ON a.user_id = b.user_id AND a.campaign_id < b.campaign_id GROUP BY ALL)
SELECT s.*, a.viewers + b.viewers - shared_viewers AS either_viewers,
       shared_viewers::DOUBLE / (a.viewers + b.viewers - shared_viewers) AS overlap
FROM s JOIN n AS a ON a.campaign_id = campaign_a JOIN n AS b ON b.campaign_id = campaign_b
"""
