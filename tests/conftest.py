"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB oracle."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLE_NAMES = ["readings", "observations", "processes", "addresses", "jvm_samples", "progress", "progress_docs"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="telemetron-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("telemetron-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


class Rows:
    """Column names and rows as plain Python values, from Spark or DuckDB."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = list(columns)
        self.rows = rows

    def __len__(self):
        return len(self.rows)


def spark_rows(df) -> Rows:
    return Rows(df.columns, [tuple(r) for r in df.collect()])


def duck(sf_dir: str, sql: str) -> Rows:
    """Run ``sql`` in DuckDB with the tables of ``sf_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(sf_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Rows(cols, cur.fetchall())


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _project(rows: Rows, columns: list[str]) -> list[tuple]:
    idx = [rows.columns.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rows.rows]


def assert_same_rows(actual, expected, rel: float = 1e-9):
    """Equal as multisets of rows over the actual columns; floats compared with tolerance."""
    if not isinstance(actual, Rows):
        actual = spark_rows(actual)
    cols = list(actual.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a = sorted(_project(actual, cols), key=_sort_key)
    e = sorted(_project(expected, cols), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            if isinstance(x, (float, int)) and isinstance(y, (float, int)) and not isinstance(x, bool) \
                    and not isinstance(y, bool) and (isinstance(x, float) or isinstance(y, float)):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12), (c, ra, re_)
            else:
                assert x == y, (c, ra, re_)
