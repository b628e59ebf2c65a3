"""Customer feature jobs over the transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewise.operators import features as feat
from scorewise.plans.sql_common import AMOUNT_SQL, EVENT_TIME_SQL
from scorewise.sources.tables import read_feature_spec, read_transactions


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's time text, its UTC instant and status (ok, missing, invalid)."""
    return feat.parse_times(read_transactions(spark, data_dir))


PARSE_EVENT_TIME_SQL = f"""
SELECT TransactionId, TransactionStartTime AS raw, {EVENT_TIME_SQL} AS event_time,
       CASE WHEN TransactionStartTime IS NULL OR TransactionStartTime IN ('', 'NA', 'N/A', 'null')
            THEN 'missing'
            WHEN {EVENT_TIME_SQL} IS NOT NULL THEN 'ok' ELSE 'invalid' END AS status
FROM transactions
"""


def rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of every customer."""
    return feat.rfm(read_transactions(spark, data_dir))


RFM_SQL = f"""
WITH t AS (SELECT CustomerId, {AMOUNT_SQL} AS usable_amount, {EVENT_TIME_SQL} AS ts FROM transactions),
anchor AS (SELECT max(ts) AS a FROM t)
SELECT CustomerId,
       CAST(floor((epoch_us(any_value(a)) - epoch_us(max(ts))) / 86400000000) AS BIGINT) AS Recency,
       count(*) AS Frequency,
       coalesce(sum(usable_amount), 0.0) AS Monetary
FROM t, anchor WHERE CustomerId IS NOT NULL GROUP BY CustomerId
"""


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer amount and value statistics."""
    return feat.customer_aggregates(read_transactions(spark, data_dir))


_AGGREGATES_SQL_COLUMNS = """
       count(*) AS Total_Transactions,
       coalesce(sum(usable_amount), 0.0) AS Total_Amount,
       coalesce(avg(usable_amount), 0.0) AS Average_Amount,
       coalesce(stddev_samp(usable_amount), 0.0) AS Amount_std,
       coalesce(min(usable_amount), 0.0) AS Amount_min,
       coalesce(max(usable_amount), 0.0) AS Amount_max,
       coalesce(sum(CAST("Value" AS DOUBLE)), 0.0) AS Value_sum,
       coalesce(avg(CAST("Value" AS DOUBLE)), 0.0) AS Value_mean"""

CUSTOMER_AGGREGATES_SQL = f"""
SELECT CustomerId, {_AGGREGATES_SQL_COLUMNS}
FROM (SELECT *, {AMOUNT_SQL} AS usable_amount FROM transactions)
WHERE CustomerId IS NOT NULL GROUP BY CustomerId
"""


def customer_rfm_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM plus each customer's most frequent channel, category, pricing code and provider."""
    return feat.customer_rfm_categories(read_transactions(spark, data_dir))


def _mode_sql(col: str, cast: str = "") -> str:
    # Most frequent non-null value; ties to the smallest.
    order_key = f"{col}" if not cast else f"CAST({col} AS {cast})"
    return (f"(SELECT {order_key} FROM transactions m WHERE m.CustomerId = c.CustomerId "
            f"AND m.{col} IS NOT NULL GROUP BY {col} ORDER BY count(*) DESC, {col} LIMIT 1)")


CUSTOMER_RFM_CATEGORIES_SQL = f"""
WITH r AS ({RFM_SQL})
SELECT c.CustomerId, c.Recency, c.Frequency, c.Monetary,
       {_mode_sql('ChannelId')} AS ChannelId,
       {_mode_sql('ProductCategory')} AS ProductCategory,
       {_mode_sql('PricingStrategy', 'INTEGER')} AS PricingStrategy,
       {_mode_sql('ProviderId')} AS ProviderId
FROM r c
"""


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's customer view: aggregates, RFM, modal categories, accounts, last time."""
    return feat.customer_profile(read_transactions(spark, data_dir))


CUSTOMER_PROFILE_SQL = f"""
WITH a AS ({CUSTOMER_AGGREGATES_SQL}),
     r AS ({CUSTOMER_RFM_CATEGORIES_SQL}),
     x AS (SELECT CustomerId, count(DISTINCT AccountId) AS n_accounts, max({EVENT_TIME_SQL}) AS last_seen
           FROM transactions WHERE CustomerId IS NOT NULL GROUP BY CustomerId)
SELECT a.*, r.Recency, r.Frequency, r.Monetary, r.ChannelId, r.ProductCategory,
       r.PricingStrategy, r.ProviderId, x.n_accounts, x.last_seen
FROM a JOIN r USING (CustomerId) JOIN x USING (CustomerId)
"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction: UTC hour, day of month, month and year."""
    return feat.calendar_features(read_transactions(spark, data_dir))


CALENDAR_FEATURES_SQL = f"""
SELECT TransactionId,
       CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER) AS TransactionHour,
       CAST(day(ts AT TIME ZONE 'UTC') AS INTEGER) AS TransactionDay,
       CAST(month(ts AT TIME ZONE 'UTC') AS INTEGER) AS TransactionMonth,
       CAST(year(ts AT TIME ZONE 'UTC') AS INTEGER) AS TransactionYear
FROM (SELECT TransactionId, {EVENT_TIME_SQL} AS ts FROM transactions)
"""


def customer_wide_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide risk model's 26 features per customer, plus the fraud flag maximum."""
    spec = feat.feature_spec_rows(read_feature_spec(spark, data_dir))
    return feat.customer_wide_features(read_transactions(spark, data_dir), spec)


CUSTOMER_WIDE_FEATURES_SQL = f"""
SELECT CustomerId,
       CAST(count(*) AS DOUBLE) AS Total_Transactions,
       coalesce(sum(usable_amount), 0.0) AS Total_Amount,
       coalesce(avg(usable_amount), 0.0) AS Average_Amount,
       coalesce(stddev_samp(usable_amount), 0.0) AS Amount_Std,
       coalesce(min(usable_amount), 0.0) AS Amount_min,
       coalesce(max(usable_amount), 0.0) AS Amount_max,
       coalesce(sum(CAST("Value" AS DOUBLE)), 0.0) AS Total_Value,
       coalesce(avg(CAST("Value" AS DOUBLE)), 0.0) AS Value_mean,
       coalesce(avg(hour(ts AT TIME ZONE 'UTC')), 0.0) AS TransactionHour_mean,
       CAST(sum(CASE WHEN ChannelId = 'ChannelId_1' THEN 1 ELSE 0 END) AS DOUBLE) AS ChannelId_ChannelId_1_sum,
       CAST(sum(CASE WHEN ChannelId = 'ChannelId_2' THEN 1 ELSE 0 END) AS DOUBLE) AS ChannelId_ChannelId_2_sum,
       CAST(sum(CASE WHEN ChannelId = 'ChannelId_3' THEN 1 ELSE 0 END) AS DOUBLE) AS ChannelId_ChannelId_3_sum,
       CAST(sum(CASE WHEN ChannelId = 'ChannelId_5' THEN 1 ELSE 0 END) AS DOUBLE) AS ChannelId_ChannelId_5_sum,
       CAST(sum(CASE WHEN ProductCategory = 'airtime' THEN 1 ELSE 0 END) AS DOUBLE) AS ProductCategory_airtime_sum,
       CAST(sum(CASE WHEN ProductCategory = 'data_bundles' THEN 1 ELSE 0 END) AS DOUBLE) AS ProductCategory_data_bundles_sum,
       CAST(sum(CASE WHEN ProductCategory = 'financial_services' THEN 1 ELSE 0 END) AS DOUBLE) AS ProductCategory_financial_services_sum,
       CAST(sum(CASE WHEN ProductCategory = 'movies' THEN 1 ELSE 0 END) AS DOUBLE) AS ProductCategory_movies_sum,
       CAST(sum(CASE WHEN ProductCategory = 'other' THEN 1 ELSE 0 END) AS DOUBLE) AS ProductCategory_other_sum,
       CAST(sum(CASE WHEN ProductCategory = 'ticket' THEN 1 ELSE 0 END) AS DOUBLE) AS ProductCategory_ticket_sum,
       CAST(sum(CASE WHEN ProductCategory = 'transport' THEN 1 ELSE 0 END) AS DOUBLE) AS ProductCategory_transport_sum,
       CAST(sum(CASE WHEN ProductCategory = 'tv' THEN 1 ELSE 0 END) AS DOUBLE) AS ProductCategory_tv_sum,
       CAST(sum(CASE WHEN ProductCategory = 'utility_bill' THEN 1 ELSE 0 END) AS DOUBLE) AS ProductCategory_utility_bill_sum,
       CAST(sum(CASE WHEN CAST(PricingStrategy AS VARCHAR) = '0' THEN 1 ELSE 0 END) AS DOUBLE) AS PricingStrategy_0_sum,
       CAST(sum(CASE WHEN CAST(PricingStrategy AS VARCHAR) = '1' THEN 1 ELSE 0 END) AS DOUBLE) AS PricingStrategy_1_sum,
       CAST(sum(CASE WHEN CAST(PricingStrategy AS VARCHAR) = '2' THEN 1 ELSE 0 END) AS DOUBLE) AS PricingStrategy_2_sum,
       CAST(sum(CASE WHEN CAST(PricingStrategy AS VARCHAR) = '4' THEN 1 ELSE 0 END) AS DOUBLE) AS PricingStrategy_4_sum,
       CAST(max(FraudResult) AS DOUBLE) AS FraudResult_max
FROM (SELECT *, {AMOUNT_SQL} AS usable_amount, {EVENT_TIME_SQL} AS ts FROM transactions)
WHERE CustomerId IS NOT NULL GROUP BY CustomerId
"""
