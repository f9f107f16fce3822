"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB comparison."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


@pytest.fixture(scope="session", params=["sf0.001", "sf0.01"])
def folder(request, root) -> str:
    return os.path.join(root, request.param)


@pytest.fixture(scope="session")
def small(root) -> str:
    return os.path.join(root, "sf0.001")


@pytest.fixture(scope="session")
def odd(root) -> str:
    path = os.path.join(root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder")
    return path


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    ck = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("marketbars-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(ck))
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in os.listdir(folder):
        name, kind = os.path.splitext(file)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, file)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, np.generic):
        v = v.item()
        return None if isinstance(v, float) and math.isnan(v) else v
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9, columns=None):
    """Compare a Spark DataFrame with a pandas frame as multisets of rows, floats within tolerance."""
    cols = columns or list(actual.columns)
    assert list(expected.columns)[: len(cols)] == cols or set(cols) <= set(expected.columns), (
        f"columns differ: {cols} vs {list(expected.columns)}"
    )
    a = sorted(_rows(actual.toPandas(), cols), key=_sort_key)
    e = sorted(_rows(expected, cols), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q, rel, abs_tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
