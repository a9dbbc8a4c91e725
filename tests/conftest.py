"""Shared fixtures: one local Spark session, the data folders and a DuckDB reference."""

from __future__ import annotations

import datetime
import math
import os
import tempfile
import time

import duckdb
import pytest

from siftwork.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = [
    "corpus_lines", "ad_lines", "budget_lines", "tick_messages", "quote_pages", "listing_pages",
    "stop_words", "watch_list", "documents", "part", "lineitem", "orders", "events", "pages",
]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="siftwork-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="siftwork-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{folder}/{name}.parquet"
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_small(small_dir):
    return duck_for(small_dir)


@pytest.fixture(scope="session")
def duck_medium(medium_dir):
    return duck_for(medium_dir)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(data) -> list[tuple]:
    """A Spark DataFrame, DuckDB relation or list of rows as normalised tuples."""
    if hasattr(data, "collect") and hasattr(data, "schema"):
        data = data.collect()
    elif hasattr(data, "fetchall"):
        data = data.fetchall()
    return [tuple(_norm(x) for x in r) for r in data]


def _coarse(v):
    if isinstance(v, float):
        return f"{v:.6g}"
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same_bag(actual, expected, ordered: bool = False):
    a, e = rows_of(actual), rows_of(expected)
    if not ordered:
        a = sorted(a, key=lambda r: repr(_coarse(r)))
        e = sorted(e, key=lambda r: repr(_coarse(r)))
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert _close(x, y), f"{x} != {y}"
