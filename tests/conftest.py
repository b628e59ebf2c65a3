"""Shared fixtures: one local Spark session, the test tables, and an SQL comparator."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("transactions", "scoring_requests", "decision_requests", "feature_records", "feature_spec")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="scorewise-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("scorewise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows table folder next to the test data")
    return odd


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, str) else v)
    return out


def _is_na(v) -> bool:
    return v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v))


def _equal(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    a_na, b_na = _is_na(a), _is_na(b)
    if a_na or b_na:
        return a_na and b_na
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_equal(x, y, rel, abs_tol) for x, y in zip(a, b))
    try:
        return bool(a == b)
    except Exception:
        return False


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys=None,
                        rel=1e-6, abs_tol=1e-6):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normalise(actual), _normalise(expected)
    sort_cols = list(keys) if keys else list(a.columns)

    def key_of(row):
        return tuple((_is_na(v), str(v) if not _is_na(v) else '') for v in row)

    a_rows = sorted((tuple(r) for r in a[sort_cols + [c for c in a.columns if c not in sort_cols]]
                     .itertuples(index=False)), key=key_of)
    e_rows = sorted((tuple(r) for r in e[sort_cols + [c for c in e.columns if c not in sort_cols]]
                     .itertuples(index=False)), key=key_of)
    for ra, re_ in zip(a_rows, e_rows):
        assert all(_equal(x, y, rel, abs_tol) for x, y in zip(ra, re_)), (ra, re_)


@pytest.fixture(scope="session")
def compare_with_sql():
    def check(result_df, data_dir: str, sql: str, keys=None, rel=1e-6, abs_tol=1e-6):
        actual = result_df.toPandas()
        expected = run_sql(data_dir, sql)
        assert_frames_match(actual, expected, keys=keys, rel=rel, abs_tol=abs_tol)
        return actual
    return check
