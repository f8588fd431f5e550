"""Shared fixtures: one local Spark session, its own store folder, and the test tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
datasets (and the small 'odd' copy with NULLs, repeats and repeated keys).
"""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime, timezone

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["web_sessions", "taxi_rides", "bike_trips", "bike_stations", "tourney_games",
          "tourney_results", "team_stats", "tourney_seeds"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def dataset(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    store = tempfile.mkdtemp(prefix="tabula-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tabula-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", os.path.join(store, "warehouse"))
        .config("spark.tabula.store", os.path.join(store, "store"))
        .config("spark.checkpoint.dir", os.path.join(store, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tabula-run-")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per table of ``base``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(value):
    """A comparable form of one value: aware times as naive UTC, floats rounded."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normal(v)) for k, v in value.items()))
    if hasattr(value, "__fields__"):
        return tuple(normal(v) for v in value)
    if isinstance(value, date):
        return value
    return value


def rows_of(records) -> list:
    return [tuple(normal(v) for v in r) for r in records]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(left, right, ordered: bool = False, tol: float = 1e-6) -> bool:
    a, b = rows_of(left), rows_of(right)
    if not ordered:
        a, b = sorted(a, key=sort_key), sorted(b, key=sort_key)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > tol * max(1.0, abs(u), abs(v)):
                    return False
            elif isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
                if abs(float(u) - float(v)) > tol * max(1.0, abs(float(u))):
                    return False
            elif u != v:
                return False
    return True
