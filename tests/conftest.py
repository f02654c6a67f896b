"""Shared fixtures: one local Spark session, the landed test tables, and a DuckDB runner."""

from __future__ import annotations

import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

LANDED_TABLES = (
    "sale_txn", "source_files", "product_catalog", "seller_directory", "region_managers",
    "sheet_cells", "txn_amendments", "lineitem", "orders", "customer", "supplier",
)


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tillroll-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tillroll-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return str(data_root() / "sf0.01")


def run_duckdb(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for name in LANDED_TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same_rows(actual, expected, rel=1e-9):
    a, e = normalised(actual), normalised(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=1e-6), (ra, re_)
            else:
                assert va == ve, (ra, re_)


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return str(data_root() / "odd")
