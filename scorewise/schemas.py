"""Explicit schemas of the input tables.

Reading with a declared schema keeps a job from silently changing behaviour
when a file arrives with an inferred type that differs from the last one.
"""

from pyspark.sql import types as T

TRANSACTIONS = T.StructType([
    T.StructField("TransactionId", T.StringType()),
    T.StructField("BatchId", T.StringType()),
    T.StructField("AccountId", T.StringType()),
    T.StructField("SubscriptionId", T.StringType()),
    T.StructField("CustomerId", T.StringType()),
    T.StructField("CurrencyCode", T.StringType()),
    T.StructField("CountryCode", T.LongType()),
    T.StructField("ProviderId", T.StringType()),
    T.StructField("ProductId", T.StringType()),
    T.StructField("ProductCategory", T.StringType()),
    T.StructField("ChannelId", T.StringType()),
    T.StructField("Amount", T.DoubleType()),
    T.StructField("Value", T.LongType()),
    T.StructField("TransactionStartTime", T.StringType()),
    T.StructField("PricingStrategy", T.LongType()),
    T.StructField("FraudResult", T.LongType()),
])

SCORING_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("body", T.StringType()),
])

DECISION_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("CustomerId", T.StringType()),
    T.StructField("Total_Transactions", T.LongType()),
    T.StructField("Total_Amount", T.DoubleType()),
    T.StructField("Average_Amount", T.DoubleType()),
    T.StructField("Amount_std", T.DoubleType()),
    T.StructField("Amount_min", T.DoubleType()),
    T.StructField("Amount_max", T.DoubleType()),
    T.StructField("Total_Value", T.DoubleType()),
    T.StructField("Value_mean", T.DoubleType()),
])

FEATURE_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("Recency", T.DoubleType()),
    T.StructField("Frequency", T.DoubleType()),
    T.StructField("Monetary", T.DoubleType()),
    T.StructField("TransactionHour", T.LongType()),
    T.StructField("TransactionDay", T.LongType()),
    T.StructField("TransactionMonth", T.LongType()),
    T.StructField("TransactionYear", T.LongType()),
    T.StructField("ChannelId", T.StringType()),
    T.StructField("ProductCategory", T.StringType()),
    T.StructField("PricingStrategy", T.StringType()),
    T.StructField("ProviderId", T.StringType()),
])

FEATURE_SPEC = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("source_column", T.StringType()),
    T.StructField("source_value", T.StringType()),
    T.StructField("statistic", T.StringType()),
])

BY_NAME = {
    "transactions": TRANSACTIONS,
    "scoring_requests": SCORING_REQUESTS,
    "decision_requests": DECISION_REQUESTS,
    "feature_records": FEATURE_RECORDS,
    "feature_spec": FEATURE_SPEC,
}
