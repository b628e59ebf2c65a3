import math

import numpy as np
import pytest

from scorewise import schemas
from scorewise.operators import profiling as prof
from scorewise.plans import profiling as jobs

SQL_CHECKED = [
    ("missing_values", jobs.MISSING_VALUES_SQL, ["column_name"]),
    ("distinct_values", jobs.DISTINCT_VALUES_SQL, None),
    ("value_counts", jobs.VALUE_COUNTS_SQL, ["column_name", "value"]),
    ("value_shares", jobs.VALUE_SHARES_SQL, ["column_name", "value"]),
    ("top_values", jobs.TOP_VALUES_SQL, ["column_name", "rank"]),
    ("fraud_rate_by_category", jobs.FRAUD_RATE_BY_CATEGORY_SQL, ["column_name", "value"]),
    ("time_range", jobs.TIME_RANGE_SQL, None),
    ("describe_numeric", jobs.DESCRIBE_NUMERIC_SQL, ["column_name"]),
    ("describe_category_amount", jobs.DESCRIBE_CATEGORY_AMOUNT_SQL, ["ProductCategory"]),
    ("correlation_matrix", jobs.CORRELATION_MATRIX_SQL, ["x", "y"]),
    ("amount_histogram", jobs.AMOUNT_HISTOGRAM_SQL, ["bin"]),
    ("value_log_histogram", jobs.VALUE_LOG_HISTOGRAM_SQL, ["bin"]),
    ("amount_kde", jobs.AMOUNT_KDE_SQL, ["point"]),
    ("value_log_kde", jobs.VALUE_LOG_KDE_SQL, ["point"]),
    ("boxplot_outliers", jobs.BOXPLOT_OUTLIERS_SQL, None),
    ("filter_category", jobs.FILTER_CATEGORY_SQL, None),
    ("financial_services_sign_split", jobs.FINANCIAL_SERVICES_SIGN_SPLIT_SQL, None),
    ("preview_rows", jobs.PREVIEW_ROWS_SQL, None),
    ("hourly_activity_profile", jobs.HOURLY_ACTIVITY_PROFILE_SQL, ["hour"]),
]


@pytest.mark.parametrize("name,sql,keys", SQL_CHECKED)
def test_profiling_jobs_match_sql(spark, medium_dir, compare_with_sql, name, sql, keys):
    compare_with_sql(getattr(jobs, name)(spark, medium_dir), medium_dir, sql, keys=keys,
                     rel=1e-6, abs_tol=1e-9)


@pytest.mark.parametrize("name,sql,keys", SQL_CHECKED)
def test_profiling_jobs_on_odd_rows(spark, odd_dir, compare_with_sql, name, sql, keys):
    compare_with_sql(getattr(jobs, name)(spark, odd_dir), odd_dir, sql, keys=keys, rel=1e-6, abs_tol=1e-9)


def test_table_profile(spark, medium_dir):
    rows = jobs.table_profile(spark, medium_dir).orderBy("position").collect()
    assert [r.column_name for r in rows] == [f.name for f in schemas.TRANSACTIONS.fields]
    assert rows[11].data_type == "double" and rows[6].data_type == "bigint"
    assert {r.n_columns for r in rows} == {16}
    assert len({r.n_rows for r in rows}) == 1


def test_approx_quantiles_within_rank_bound(spark, medium_dir):
    import duckdb
    vals = np.sort(np.array([r[0] for r in duckdb.sql(
        f"SELECT Amount FROM '{medium_dir}/transactions.parquet' "
        "WHERE Amount IS NOT NULL AND NOT isnan(Amount)").fetchall()]))
    n = len(vals)
    got = jobs.approx_amount_quantiles(spark, medium_dir).orderBy("p").collect()
    assert [r.p for r in got] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    prev = -math.inf
    for r in got:
        lo, hi = np.searchsorted(vals, r.value, "left"), np.searchsorted(vals, r.value, "right")
        assert hi > lo, "value must occur in the data"
        assert lo - 0.01 * n <= r.p * n <= hi + 0.01 * n
        assert r.value >= prev
        prev = r.value


def test_approx_distinct_within_five_percent(spark, medium_dir):
    import duckdb
    exact = dict(duckdb.sql(
        f"SELECT ProductCategory, count(DISTINCT CustomerId) FROM '{medium_dir}/transactions.parquet' "
        "WHERE ProductCategory IS NOT NULL GROUP BY 1").fetchall())
    exact[None] = duckdb.sql(f"SELECT count(DISTINCT CustomerId) FROM '{medium_dir}/transactions.parquet'"
                             ).fetchall()[0][0]
    got = {r.scope: r.n_customers_estimate for r in jobs.approx_distinct_customers(spark, medium_dir).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_histogram_constant_column_and_max_in_last_bin(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (float("nan"),), (None,)], "_x double")
    rows = prof.histogram(df.where("_x is not null and not isnan(_x)"), bins=50).orderBy("bin").collect()
    assert len(rows) == 50 and rows[0].lower == 4.5 and rows[-1].upper == pytest.approx(5.5)
    assert sum(r["count"] for r in rows) == 2 and rows[25]["count"] == 2
    df2 = spark.createDataFrame([(0.0,), (10.0,)], "_x double")
    rows2 = prof.histogram(df2, bins=50).orderBy("bin").collect()
    assert rows2[0]["count"] == 1 and rows2[49]["count"] == 1


def test_correlation_constant_column_is_null(spark):
    rows = [("T%d" % i, "C", float(i), 7, None, 1, 0) for i in range(5)]
    df = spark.createDataFrame(rows, "TransactionId string, CustomerId string, Amount double, Value long, "
                                     "TransactionStartTime string, PricingStrategy long, FraudResult long")
    got = {(r.x, r.y): r for r in prof.correlation_matrix(df).collect()}
    assert got[("Amount", "Value")].corr is None and got[("Amount", "Amount")].corr == 1.0
    assert got[("Value", "Value")].corr is None and got[("Amount", "Value")].n_pairs == 5


def test_preview_passes_over_repeated_ids(spark):
    df = spark.createDataFrame([("a",)] * 50 + [("b",)] * 30 + [("c",), ("d",), (None,)], "TransactionId string")
    assert sorted(r[0] for r in prof.preview_rows(df, 3).distinct().collect()) == ["a", "b", "c"]
    assert prof.preview_rows(df, 3).count() == 81
    assert prof.preview_rows(df, 9).count() == 82
    assert prof.preview_rows(df.limit(0), 3).count() == 0
