"""Shared fixtures: a local Spark session, the sample data folders and a DuckDB comparison helper.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb
import pytest

from parcelflow.session import local_session
from parcelflow.sources.tables import TABLE_NAMES


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="parcelflow-tests")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


def sample_dirs() -> list[str]:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        return []
    dirs = [str(Path(root) / "sf0.01")]
    odd = Path(root) / "odd"
    if odd.exists():
        dirs.append(str(odd))
    return dirs


def duck_query(data_dir: str, sql: str):
    """Run ``sql`` in DuckDB with every table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def normalize(rows, places: int = 6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def assert_same_rows(spark_df, duck_cols, duck_rows, places: int = 6):
    """Compare as multisets of rows, floats to ``places`` decimals, columns by name and order."""
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    got = normalize([tuple(r) for r in spark_df.collect()], places)
    want = normalize(duck_rows, places)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
