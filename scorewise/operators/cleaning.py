"""Cleaning of typed transactions: one spelling per category and currency, replayed rows counted, conflicts flagged."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRODUCT_CATEGORIES = ["airtime", "data_bundles", "financial_services", "movies", "other", "ticket", "transport", "tv", "utility_bill"]


def category_name(category: Column) -> Column:
    """The known category that the text spells, whatever its outer spaces and ASCII case; any other text as it is."""
    name = F.translate(F.btrim(category, F.lit(" ")), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(name.isin(PRODUCT_CATEGORIES), name).otherwise(category)


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """One row per distinct cleaned transaction row: its columns, n_copies and conflicting.

    Rows are equal if all columns are, null and null included. n_copies counts the input rows. conflicting marks every row of a
    TransactionId that has several distinct rows, such as one sent again with another sign; none of them is chosen. Rows
    without a TransactionId don't conflict.
    """
    columns = transactions.columns
    cleaned = transactions.withColumns({
        "ProductCategory": category_name(F.col("ProductCategory")),
        "CurrencyCode": F.translate(F.btrim("CurrencyCode", F.lit(" ")), string.ascii_lowercase, string.ascii_uppercase)})
    # Dealt by id, the copies and the versions of a transaction are in one task, so whole rows are shuffled only once. Rows without an id are
    # dealt by all columns.
    dealt = cleaned.withColumn("_deal", F.when(F.col("TransactionId").isNull(), F.xxhash64(*columns)).otherwise(F.xxhash64("TransactionId"))).repartition("_deal")
    rows = dealt.groupBy("_deal", *columns).agg(F.count("*").alias("n_copies"))
    versions = F.count("*").over(Window.partitionBy("_deal", "TransactionId"))
    return rows.select(*columns, "n_copies", (F.col("TransactionId").isNotNull() & (versions > 1)).alias("conflicting"))
