"""Shared fixtures: one local Spark session, the test tables and a DuckDB oracle."""

from __future__ import annotations

import glob
import math
import os
import tempfile
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def tables_folder(name: str) -> str:
    """A table folder under TEST_DATA_DIR; tests on a folder that is not there are skipped."""
    path = f"{data_root()}/{name}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not present")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sensorflow-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("sensorflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{data_root()}/sf0.01"


def duck(folder: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    return tuple(
        (0, "") if v is None
        else (1, f"{v:.6e}") if isinstance(v, float) and not math.isnan(v)
        else (2, "nan") if isinstance(v, float)
        else (3, repr(v))
        for v in row
    )


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: list, expected: list) -> None:
    """Multiset equality of two row lists, doubles compared with a tolerance."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for x, y in zip(g, e):
        assert _same(x, y), f"row {x} != expected {y}"
