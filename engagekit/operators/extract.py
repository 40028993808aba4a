"""Projections of the source feeds to their raw-layer columns.

A projection is a pure ``select``: rows are neither added nor dropped,
values (NULLs, invalid JSON, repeated deliveries) are copied unchanged, and
the Parquet scan reads only the projected columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.sources.feeds import (
    CARD_CLICKS,
    CARD_IMPRESSIONS,
    CARD_SENDS,
    CUSTOM_EVENTS,
    PURCHASE_EVENTS,
    RAW_COLUMNS,
    require_columns,
)


def project(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep ``columns`` in the given order, named in lower case."""
    columns = list(columns)
    require_columns({"feed": df}, {"feed": columns})
    return df.select(*[F.col(c).alias(c.lower()) for c in columns])


def extract(df: DataFrame, feed: str) -> DataFrame:
    """Raw-layer projection of one feed."""
    return project(df, RAW_COLUMNS[feed])


def extract_sends(df: DataFrame) -> DataFrame:
    return extract(df, CARD_SENDS)


def extract_impressions(df: DataFrame) -> DataFrame:
    return extract(df, CARD_IMPRESSIONS)


def extract_clicks(df: DataFrame) -> DataFrame:
    return extract(df, CARD_CLICKS)


def extract_purchases(df: DataFrame) -> DataFrame:
    return extract(df, PURCHASE_EVENTS)


def extract_behaviors(df: DataFrame) -> DataFrame:
    return extract(df, CUSTOM_EVENTS)


def attributed(df: DataFrame, key: str = "campaign_id") -> DataFrame:
    """Rows that carry a campaign; the filter reaches the Parquet scan."""
    return df.where(F.col(key).isNotNull())


# Equivalent SQL (DuckDB dialect) for the projections, over the source feeds.
EXTRACT_SENDS_SQL = "SELECT user_id, time, content_card_id, campaign_id FROM card_sends"
EXTRACT_IMPRESSIONS_SQL = "SELECT user_id, time, content_card_id, campaign_id FROM card_impressions"
EXTRACT_CLICKS_SQL = "SELECT user_id, time, content_card_id, campaign_id FROM card_clicks"
EXTRACT_PURCHASES_SQL = "SELECT user_id, time, product_id, properties FROM purchase_events"
EXTRACT_BEHAVIORS_SQL = "SELECT user_id, time, properties, ad_id FROM custom_events"
ATTRIBUTED_CLICKS_SQL = (
    "SELECT user_id, time, content_card_id, campaign_id FROM card_clicks "
    "WHERE campaign_id IS NOT NULL"
)
ATTRIBUTED_IMPRESSIONS_SQL = (
    "SELECT user_id, time, content_card_id, campaign_id FROM card_impressions "
    "WHERE campaign_id IS NOT NULL"
)
