"""Exploratory profiling jobs over the transaction table (the tables behind the EDA figures)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewise.operators import profiling as prof
from scorewise.plans.sql_common import AMOUNT_SQL, EVENT_TIME_SQL
from scorewise.sources.tables import read_stored_transactions, read_transactions


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and each column's name, position and type, as the table is stored."""
    return prof.table_profile(spark, read_stored_transactions(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null (or NaN) count and percentage of every stored column."""
    return prof.missing_values(read_stored_transactions(spark, data_dir))


MISSING_VALUES_SQL = """
WITH n AS (SELECT count(*) AS rows FROM transactions),
m AS (
  UNPIVOT (SELECT
     count_if(TransactionId IS NULL) AS TransactionId, count_if(BatchId IS NULL) AS BatchId,
     count_if(AccountId IS NULL) AS AccountId, count_if(SubscriptionId IS NULL) AS SubscriptionId,
     count_if(CustomerId IS NULL) AS CustomerId, count_if(CurrencyCode IS NULL) AS CurrencyCode,
     count_if(CountryCode IS NULL) AS CountryCode, count_if(ProviderId IS NULL) AS ProviderId,
     count_if(ProductId IS NULL) AS ProductId, count_if(ProductCategory IS NULL) AS ProductCategory,
     count_if(ChannelId IS NULL) AS ChannelId, count_if(Amount IS NULL OR isnan(Amount)) AS Amount,
     count_if("Value" IS NULL) AS "Value", count_if(TransactionStartTime IS NULL) AS TransactionStartTime,
     count_if(PricingStrategy IS NULL) AS PricingStrategy, count_if(FraudResult IS NULL) AS FraudResult
   FROM transactions)
  ON COLUMNS(*) INTO NAME column_name VALUE n_missing)
SELECT column_name, CAST(n_missing AS BIGINT) AS n_missing,
       100.0 * n_missing / nullif(rows, 0) AS pct_missing
FROM m, n
"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, NULL included, of the category, currency and country columns."""
    return prof.distinct_values(read_transactions(spark, data_dir))


DISTINCT_VALUES_SQL = """
SELECT DISTINCT column_name, value FROM (
  FROM (SELECT ChannelId, ProviderId, ProductCategory,
          CAST(PricingStrategy AS VARCHAR) AS PricingStrategy, CurrencyCode,
          CAST(CountryCode AS VARCHAR) AS CountryCode FROM transactions)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN
          (ChannelId, ProviderId, ProductCategory, PricingStrategy, CurrencyCode, CountryCode)))
"""

_COUNTED_SQL = """
  UNPIVOT (SELECT CAST(FraudResult AS VARCHAR) AS FraudResult, ProductCategory, ChannelId, ProviderId,
                  CAST(PricingStrategy AS VARCHAR) AS PricingStrategy FROM transactions)
  ON COLUMNS(*) INTO NAME column_name VALUE value"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per value of the fraud flag, category, channel, provider and pricing columns."""
    return prof.value_counts(read_transactions(spark, data_dir))


VALUE_COUNTS_SQL = f"""
SELECT column_name, value, count(*) AS count FROM ({_COUNTED_SQL}) GROUP BY column_name, value
"""


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of non-null rows per value of each counted column; the fraud rate is FraudResult '1'."""
    return prof.value_shares(read_transactions(spark, data_dir))


VALUE_SHARES_SQL = f"""
SELECT column_name, value, count, count / sum(count) OVER (PARTITION BY column_name) AS share
FROM ({VALUE_COUNTS_SQL})
"""


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent values of the product, category, channel, provider and pricing columns."""
    return prof.top_values(read_transactions(spark, data_dir))


TOP_VALUES_SQL = """
WITH c AS (
  SELECT column_name, value, count(*) AS count FROM (
    UNPIVOT (SELECT ProductId, ProductCategory, ChannelId, ProviderId,
                    CAST(PricingStrategy AS VARCHAR) AS PricingStrategy FROM transactions)
    ON COLUMNS(*) INTO NAME column_name VALUE value)
  GROUP BY column_name, value),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC) AS rank FROM c)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count FROM r WHERE rank <= 10
"""


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rows and rate per product category, channel and provider value."""
    return prof.fraud_rate_by_category(read_transactions(spark, data_dir))


FRAUD_RATE_BY_CATEGORY_SQL = """
SELECT column_name, value, count(*) AS n_rows, count_if(FraudResult = 1) AS n_fraud,
       count_if(FraudResult = 1) / count(*) AS fraud_rate
FROM (FROM (SELECT FraudResult, ProductCategory, ChannelId, ProviderId FROM transactions)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN (ProductCategory, ChannelId, ProviderId)))
GROUP BY column_name, value
"""


def time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last valid transaction time and counts of ok, missing and invalid time texts."""
    return prof.time_range(read_transactions(spark, data_dir))


TIME_RANGE_SQL = f"""
WITH t AS (SELECT {EVENT_TIME_SQL} AS ts,
       TransactionStartTime IS NULL OR TransactionStartTime IN ('', 'NA', 'N/A', 'null') AS missing
       FROM transactions)
SELECT min(ts) AS first_time, max(ts) AS last_time,
       count_if(NOT missing AND ts IS NOT NULL) AS n_ok, count_if(missing) AS n_missing,
       count_if(NOT missing AND ts IS NULL) AS n_invalid
FROM t
"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of Amount, Value, PricingStrategy and FraudResult."""
    return prof.describe_numeric(read_transactions(spark, data_dir))


def _describe_sql_columns(x: str) -> str:
    return (f"count({x}) AS count, avg({x}) AS mean, stddev_samp({x}) AS std, min({x}) AS min, "
            f"quantile_cont({x}, 0.25) AS q25, quantile_cont({x}, 0.5) AS q50, "
            f"quantile_cont({x}, 0.75) AS q75, max({x}) AS max")


DESCRIBE_NUMERIC_SQL = f"""
SELECT column_name, {_describe_sql_columns('x')}
FROM (FROM (SELECT {AMOUNT_SQL} AS Amount, CAST("Value" AS DOUBLE) AS "Value",
             CAST(PricingStrategy AS DOUBLE) AS PricingStrategy, CAST(FraudResult AS DOUBLE) AS FraudResult
             FROM transactions)
      UNPIVOT INCLUDE NULLS (x FOR column_name IN (Amount, "Value", PricingStrategy, FraudResult)))
GROUP BY column_name
"""


def describe_category_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """The amount summary within each product category (exact text)."""
    return prof.describe_category_amount(read_transactions(spark, data_dir))


DESCRIBE_CATEGORY_AMOUNT_SQL = f"""
SELECT ProductCategory, {_describe_sql_columns('x')}
FROM (SELECT ProductCategory, {AMOUNT_SQL} AS x FROM transactions WHERE ProductCategory IS NOT NULL)
GROUP BY ProductCategory
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of Amount, Value, PricingStrategy and FraudResult, pairwise complete."""
    return prof.correlation_matrix(read_transactions(spark, data_dir))


CORRELATION_MATRIX_SQL = f"""
WITH v AS (SELECT {AMOUNT_SQL} AS Amount, CAST("Value" AS DOUBLE) AS "Value",
                  CAST(PricingStrategy AS DOUBLE) AS PricingStrategy,
                  CAST(FraudResult AS DOUBLE) AS FraudResult FROM transactions),
l AS (FROM (SELECT row_number() OVER () AS rid, * FROM v)
      UNPIVOT INCLUDE NULLS (val FOR col IN (Amount, "Value", PricingStrategy, FraudResult))),
p AS (SELECT a.col AS x, b.col AS y, a.val AS xv, b.val AS yv
      FROM l a JOIN l b USING (rid) WHERE a.val IS NOT NULL AND b.val IS NOT NULL)
SELECT x, y,
       CASE WHEN count(*) >= 2 AND stddev_pop(xv) > 0 AND stddev_pop(yv) > 0
            THEN CASE WHEN x = y THEN 1.0 ELSE covar_pop(xv, yv) / (stddev_pop(xv) * stddev_pop(yv)) END
       END AS corr,
       count(*) AS n_pairs
FROM p GROUP BY x, y
"""


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of amounts in 50 equal-width bins between the smallest and largest amount."""
    return prof.amount_histogram(read_transactions(spark, data_dir))


def _histogram_sql(values_sql: str) -> str:
    return f"""
WITH v AS ({values_sql}),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
c AS (SELECT CAST(least(floor((x - lo) / ((hi - lo) / 50)), 49) AS INTEGER) AS bin, count(*) AS n
      FROM v, b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * ((hi - lo) / 50) AS lower,
       lo + (g.bin + 1) * ((hi - lo) / 50) AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM range(50) g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin WHERE b.lo IS NOT NULL
"""


AMOUNT_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT {AMOUNT_SQL} AS x FROM transactions WHERE Amount IS NOT NULL AND NOT isnan(Amount)")


def value_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of values in 50 equal-width bins on a base-10 log scale."""
    return prof.value_log_histogram(read_transactions(spark, data_dir))


VALUE_LOG_HISTOGRAM_SQL = _histogram_sql('SELECT log10("Value") AS x FROM transactions WHERE "Value" > 0')


def amount_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of amounts on 200 points, also on the histogram's count scale."""
    return prof.amount_kde(read_transactions(spark, data_dir))


AMOUNT_KDE_SQL = f"""
WITH v AS (SELECT {AMOUNT_SQL} AS x FROM transactions WHERE Amount IS NOT NULL AND NOT isnan(Amount)),
s AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi
      FROM v HAVING count(*) >= 2 AND max(x) > min(x)),
g AS (SELECT CAST(k AS INTEGER) AS point, lo + k * (hi - lo) / 199 AS t FROM s, range(200) r(k))
SELECT g.point, g.t, sum(exp(-pow((g.t - v.x) / s.h, 2) / 2)) / (s.n * s.h * sqrt(2 * pi())) AS density,
       sum(exp(-pow((g.t - v.x) / s.h, 2) / 2)) / (s.n * s.h * sqrt(2 * pi())) * s.n * (s.hi - s.lo) / 50
         AS scaled
FROM g, v, s GROUP BY g.point, g.t, s.n, s.h, s.hi, s.lo
"""


def value_log_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of log10 transaction values on 200 points (the log-scale figure's curve)."""
    return prof.value_log_kde(read_transactions(spark, data_dir))


VALUE_LOG_KDE_SQL = AMOUNT_KDE_SQL.replace(
    f"SELECT {AMOUNT_SQL} AS x FROM transactions WHERE Amount IS NOT NULL AND NOT isnan(Amount)",
    'SELECT log10("Value") AS x FROM transactions WHERE "Value" > 0')


def boxplot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with an amount beyond the box-plot whiskers."""
    return prof.boxplot_outliers(read_transactions(spark, data_dir))


BOXPLOT_OUTLIERS_SQL = f"""
WITH v AS (SELECT TransactionId, CustomerId, {AMOUNT_SQL} AS x FROM transactions
           WHERE Amount IS NOT NULL AND NOT isnan(Amount)),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM q),
w AS (SELECT min(x) FILTER (WHERE x >= low) AS lw, max(x) FILTER (WHERE x <= high) AS uw FROM v, f)
SELECT TransactionId, CustomerId, x AS Amount, CASE WHEN x < low THEN 'low' ELSE 'high' END AS side,
       lw AS lower_whisker, uw AS upper_whisker
FROM v, f, w WHERE x < low OR x > high
"""


def filter_category(spark: SparkSession, data_dir: str, category: str = "financial_services") -> DataFrame:
    """Transactions of one product category (exact text), all columns as stored."""
    return prof.filter_category(read_transactions(spark, data_dir), category)


FILTER_CATEGORY_SQL = "SELECT * FROM transactions WHERE ProductCategory = 'financial_services'"


def financial_services_sign_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits (negative amounts) and debits (positive) of financial services, counted and totalled."""
    return prof.sign_split(read_transactions(spark, data_dir), "financial_services")


FINANCIAL_SERVICES_SIGN_SPLIT_SQL = """
SELECT count(*) AS n_rows,
       count_if(Amount < 0 AND NOT isnan(Amount)) AS n_negative,
       coalesce(sum(Amount) FILTER (WHERE Amount < 0 AND NOT isnan(Amount)), 0.0) AS sum_negative,
       count_if(Amount > 0 AND NOT isnan(Amount)) AS n_positive,
       coalesce(sum(Amount) FILTER (WHERE Amount > 0 AND NOT isnan(Amount)), 0.0) AS sum_positive,
       count_if(Amount = 0) AS n_zero,
       count_if(Amount IS NULL OR isnan(Amount)) AS n_missing
FROM transactions WHERE ProductCategory = 'financial_services'
"""


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Every row of the five smallest transaction ids."""
    return prof.preview_rows(read_transactions(spark, data_dir), n)


PREVIEW_ROWS_SQL = """
SELECT * FROM transactions WHERE TransactionId IN
  (SELECT DISTINCT TransactionId FROM transactions WHERE TransactionId IS NOT NULL
   ORDER BY TransactionId LIMIT 5)
"""


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, customers, amount and fraud rate for each UTC hour of the day."""
    return prof.hourly_activity_profile(read_transactions(spark, data_dir))


HOURLY_ACTIVITY_PROFILE_SQL = f"""
WITH t AS (SELECT CAST(hour(({EVENT_TIME_SQL}) AT TIME ZONE 'UTC') AS INTEGER) AS hour, CustomerId,
                  {AMOUNT_SQL} AS a, FraudResult FROM transactions),
h AS (SELECT hour, count(*) AS n, count(DISTINCT CustomerId) AS c, sum(a) AS s,
             count_if(FraudResult = 1) AS f FROM t WHERE hour IS NOT NULL GROUP BY hour)
SELECT CAST(g.hour AS INTEGER) AS hour, coalesce(n, 0) AS n_transactions, coalesce(c, 0) AS n_customers,
       coalesce(s, 0.0) AS total_amount, coalesce(f, 0) AS n_fraud, f / n AS fraud_rate
FROM range(24) g(hour) LEFT JOIN h ON h.hour = g.hour
"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount percentiles for tables too large for exact quantiles."""
    return prof.approx_amount_quantiles(read_transactions(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per product category and overall."""
    return prof.approx_distinct_customers(read_transactions(spark, data_dir))
