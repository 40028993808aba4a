"""Token totals for every context limit, from an exact histogram of encoded lengths.

Documents are aggregated by their number of tokens. The histogram is all that is
needed to say how many documents fit a context limit, how many tokens they hold,
and how many tokens remain if longer documents are cut. n different lengths need
n^2/2 tokens at least, so the histogram of 10^13 tokens has under 5 million rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def histogram(counts: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """``docs`` for each different length; a null length counts as 0."""
    length = F.coalesce(F.col(length_col), F.lit(0)).cast("bigint").alias("length")
    return counts.groupBy(length).agg(F.count(F.lit(1)).alias("docs"))


def context_limits(lengths: DataFrame) -> DataFrame:
    """What each context limit means for the documents of a ``histogram``.

    One row for each different length taken as the limit ``context_limit``:
    ``docs`` of just that length, ``docs_within`` the limit and their share
    ``quantile`` (so the smallest limit with a share of q or more is the
    q-quantile of the lengths), ``tokens_within`` those documents,
    ``tokens_truncated`` that remain of all documents cut at the limit, and
    ``tokens_total``. An empty histogram gives no rows.
    """
    within = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    longer = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.col("length") * F.col("docs")
    sums = lengths.select(
        F.col("length").alias("context_limit"),
        "docs",
        F.sum("docs").over(within).alias("docs_within"),
        F.sum(tokens).over(within).alias("tokens_within"),
        F.coalesce(F.sum("docs").over(longer), F.lit(0)).alias("docs_longer"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("tokens_longer"),
    )
    return sums.select(
        "context_limit",
        "docs",
        "docs_within",
        (F.col("docs_within") / (F.col("docs_within") + F.col("docs_longer"))).alias("quantile"),
        "tokens_within",
        (F.col("tokens_within") + F.col("context_limit") * F.col("docs_longer")).alias("tokens_truncated"),
        (F.col("tokens_within") + F.col("tokens_longer")).alias("tokens_total"),
    )


def truncated_totals(lengths: DataFrame, limits: Sequence[int]) -> DataFrame:
    """``tokens_truncated`` for given limits, which need not be lengths that occur."""
    sums = lengths.agg(
        *[F.sum(F.least("length", F.lit(limit)) * F.col("docs")).alias(str(limit)) for limit in limits]
    )
    pairs = F.array(*[F.struct(F.lit(x).alias("context_limit"), F.coalesce(F.col(f"`{x}`"), F.lit(0)).alias("tokens_truncated")) for x in limits])
    return sums.select(F.inline(pairs))
