"""Shared fixtures: one local Spark session and DuckDB comparisons.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from pathlib import Path

import pytest

LIBRARY_DIR = Path(__file__).resolve().parents[1] / "tillroll"


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    ckpt = tempfile.mkdtemp(prefix="tillroll-test-ckpt-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tillroll-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", ckpt)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def duck(folder: str, sql: str):
    """Run SQL in DuckDB with each Parquet table of `folder` as a view."""
    import duckdb

    con = duckdb.connect()
    for f in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or v is getattr(__import__("pandas"), "NA", object()) or v is getattr(__import__("pandas"), "NaT", object()):
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo else v
    if hasattr(v, "item"):
        return _norm(v.item())
    if hasattr(v, "to_pydatetime"):
        return _norm(v.to_pydatetime())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def assert_same_rows(actual_rows, expected_rows, tol: float = 1e-6):
    """Compare two row collections ignoring order; numbers within `tol`."""
    a = sorted([tuple(_norm(v) for v in r) for r in actual_rows], key=_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected_rows], key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), f"{ra} != {re_}"
            else:
                if isinstance(x, dt.date) and isinstance(y, dt.datetime):
                    y = y.date()
                if isinstance(y, dt.date) and isinstance(x, dt.datetime):
                    x = x.date()
                assert x == y, f"{ra} != {re_}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(folder: str, sql: str):
    pdf = duck(folder, sql)
    return [tuple(r) for r in pdf.astype(object).itertuples(index=False, name=None)]


def find_query(name: str):
    """The plan function called `name` in any module of tillroll.plans."""
    import importlib
    import pkgutil

    import tillroll.plans as plans
    import tillroll.streaming as streaming

    for pkg in (plans, streaming):
        for m in pkgutil.iter_modules(pkg.__path__):
            mod = importlib.import_module(f"{pkg.__name__}.{m.name}")
            fn = getattr(mod, name, None)
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
                return fn
    raise LookupError(name)
