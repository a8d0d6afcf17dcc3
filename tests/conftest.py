"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and
``odd`` (a small copy of the tables with NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import duckdb
import pytest

from starmart.session import builder
from starmart.specs import LOAD_LOG_SCHEMAS, SOURCES


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = builder("local[8]", 8).config("spark.sql.adaptive.coalescePartitions.enabled", "true").getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``source_dir`` as views."""
    con = duckdb.connect()
    for name in (*SOURCES, *LOAD_LOG_SCHEMAS):
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows(df) -> Counter:
    """The rows of a Spark DataFrame as a multiset of tuples."""
    return Counter(tuple(r) for r in df.collect())


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> Counter:
    return Counter(tuple(r) for r in con.execute(sql).fetchall())


def diff(got: Counter, want: Counter, limit: int = 5) -> str:
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return f"{sum((got - want).values())} extra, e.g. {extra}; {sum((want - got).values())} missing, e.g. {missing}"
