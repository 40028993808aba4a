"""Shared fixtures: one local Spark session, the test tables, a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime, timezone

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "card_sends",
    "card_impressions",
    "card_clicks",
    "purchase_events",
    "custom_events",
    "campaigns",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("engagekit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="engagekit-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return sf_dir("sf0.01")


@pytest.fixture()
def warehouse() -> str:
    return tempfile.mkdtemp(prefix="engagekit-wh-", dir="/tmp")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each table of ``folder`` as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    if isinstance(v, date):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(rel) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def _close(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> None:
    """Multiset equality, floats compared with a relative tolerance."""
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    g = sorted(got, key=lambda r: _key([None if isinstance(x, float) else x for x in r]) + _key([x for x in r if isinstance(x, float)]))
    w = sorted(want, key=lambda r: _key([None if isinstance(x, float) else x for x in r]) + _key([x for x in r if isinstance(x, float)]))
    for a, b in zip(g, w):
        assert len(a) == len(b)
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"{a} != {b}"
