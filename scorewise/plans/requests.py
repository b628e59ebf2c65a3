"""Request handling jobs: reading and validating scoring and credit-decision requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewise.operators import features as feat
from scorewise.operators import requests as rq
from scorewise.operators import validation as val
from scorewise.sources.tables import read_feature_spec, read_requests, read_table


def read_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per RFM record of every scoring request, in body order."""
    return rq.read_scoring_requests(read_requests(spark, data_dir))


def validate_rfm_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and rejection reasons of every scoring request row."""
    return rq.validate_rfm_requests(read_requests(spark, data_dir))


def rejected_request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected scoring requests per client and reason, to watch input quality."""
    return rq.rejected_request_report(read_requests(spark, data_dir))


def validate_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field checks of every credit-decision request."""
    return val.validate_customer_features(read_table(spark, data_dir, "decision_requests"))


_FEATURES_SQL = """
  request_id, CustomerId, Total_Transactions, Total_Amount, Average_Amount,
  coalesce(CASE WHEN NOT isnan(Amount_std) THEN Amount_std END, 0.0) AS Amount_std,
  Amount_min, Amount_max, Total_Value, Value_mean"""

_REASONS_SQL = """list_sort(list_filter([
    CASE WHEN CustomerId IS NULL THEN 'missing:CustomerId' END,
    CASE WHEN Total_Transactions IS NULL THEN 'missing:Total_Transactions' END,
    CASE WHEN Total_Amount IS NULL OR isnan(Total_Amount) THEN 'missing:Total_Amount' END,
    CASE WHEN Average_Amount IS NULL OR isnan(Average_Amount) THEN 'missing:Average_Amount' END,
    CASE WHEN Amount_min IS NULL OR isnan(Amount_min) THEN 'missing:Amount_min' END,
    CASE WHEN Amount_max IS NULL OR isnan(Amount_max) THEN 'missing:Amount_max' END,
    CASE WHEN Total_Value IS NULL OR isnan(Total_Value) THEN 'missing:Total_Value' END,
    CASE WHEN Value_mean IS NULL OR isnan(Value_mean) THEN 'missing:Value_mean' END], lambda x: x IS NOT NULL))"""

VALIDATE_CUSTOMER_FEATURES_SQL = f"""
SELECT {_FEATURES_SQL}, len({_REASONS_SQL}) = 0 AS valid, {_REASONS_SQL} AS reasons
FROM decision_requests
"""


def _aligned(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    names = [name for name, *_ in feat.feature_spec_rows(read_feature_spec(spark, data_dir))]
    validated = val.validate_customer_features(read_table(spark, data_dir, "decision_requests"))
    return val.align_features(validated, names), names


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid credit-decision requests in the wide model's feature order."""
    return _aligned(spark, data_dir)[0]


_ZERO_FEATURES = ["TransactionHour_mean", "ChannelId_ChannelId_1_sum", "ChannelId_ChannelId_2_sum",
                  "ChannelId_ChannelId_3_sum", "ChannelId_ChannelId_5_sum", "ProductCategory_airtime_sum",
                  "ProductCategory_data_bundles_sum", "ProductCategory_financial_services_sum",
                  "ProductCategory_movies_sum", "ProductCategory_other_sum", "ProductCategory_ticket_sum",
                  "ProductCategory_transport_sum", "ProductCategory_tv_sum", "ProductCategory_utility_bill_sum",
                  "PricingStrategy_0_sum", "PricingStrategy_1_sum", "PricingStrategy_2_sum",
                  "PricingStrategy_4_sum"]

ALIGN_FEATURES_SQL = f"""
SELECT request_id, CAST(Total_Transactions AS DOUBLE) AS Total_Transactions, Total_Amount, Average_Amount,
       Amount_std AS Amount_Std, Amount_min, Amount_max, Total_Value, Value_mean,
       {", ".join(f"0.0 AS {z}" for z in _ZERO_FEATURES)}
FROM ({VALIDATE_CUSTOMER_FEATURES_SQL}) WHERE valid
"""


def select_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned requests cut to the 23 inputs of the loan-amount model."""
    aligned, names = _aligned(spark, data_dir)
    return val.select_model_features(aligned, names)


SELECT_MODEL_FEATURES_SQL = f"""
SELECT request_id, CAST(Total_Transactions AS DOUBLE) AS Total_Transactions, Average_Amount,
       Amount_std AS Amount_Std, Amount_min, Amount_max,
       {", ".join(f"0.0 AS {z}" for z in _ZERO_FEATURES)}
FROM ({VALIDATE_CUSTOMER_FEATURES_SQL}) WHERE valid
"""
