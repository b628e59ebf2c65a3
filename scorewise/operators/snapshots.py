"""Customer values as of several instants, from one pass over the transactions.

Each transaction falls into the interval that ends at the first instant at or after it. One aggregation sums up
each customer's intervals; running totals over them give every instant's values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewise.functions import numeric
from scorewise.functions import time as tf
from scorewise.operators.features import CUSTOMER

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _timed(tx: DataFrame) -> DataFrame:
    """Customer, time, number and amount of each transaction; monthly_totals() are returned as they are."""
    if {"_t", "_n", "_a"} <= set(tx.columns):
        return tx
    return tx.select(CUSTOMER, F.unix_micros(tf.parse_event_time("TransactionStartTime")).alias("_t"), F.lit(1).alias("_n"),
                     numeric.nan_to_null("Amount").alias("_a"))


def _month() -> Column:
    time = F.timestamp_micros("_t")
    return (tf.utc_year(time) * 12 + tf.utc_month(time)).alias("_month")


def monthly_totals(tx: DataFrame) -> DataFrame:
    """Per customer and UTC month with valid times: the latest of them, the number of transactions and their amount.

    month_ends() and rfm_snapshots() take these totals in place of the transactions, which are then read once for both. Store them.
    """
    totals = _timed(tx).groupBy(CUSTOMER, _month()).agg(F.max("_t").alias("_t"), F.sum("_n").alias("_n"), F.sum("_a").alias("_a"))
    # A condition on the month would be checked on every transaction, and its time text read twice.
    return totals.where("_t is not null").drop("_month")


def month_ends(tx: DataFrame) -> list[dt.datetime]:
    """The latest valid time in each UTC month that has one, over all rows, in order. One value per month reaches the driver."""
    last = _timed(tx).groupBy(_month()).agg(F.max("_t").alias("t")).where("t is not null").orderBy("t").collect()
    return [_EPOCH + dt.timedelta(microseconds=r["t"]) for r in last]


def _micros(instant: dt.datetime) -> int:
    if instant.tzinfo is None:
        raise ValueError("an instant needs a time zone")
    return (instant - _EPOCH) // dt.timedelta(microseconds=1)


def rfm_snapshots(tx: DataFrame, instants: list[dt.datetime]) -> DataFrame:
    """(as_of, CustomerId, Recency, Frequency, Monetary) for each instant and each customer with a valid time at or before it.

    Equal to rfm(tx, as_of) for every instant, apart from the order in which amounts are added up. Instants need a time zone; repeated ones count once.
    Monthly totals can only tell the values at month ends.
    """
    ends = sorted({_micros(i) for i in instants})
    if not ends:
        return tx.sparkSession.createDataFrame([], "as_of timestamp, CustomerId string, Recency bigint, Frequency bigint, Monetary double")
    rows = _timed(tx)
    if rows is tx and not set(ends) <= set(map(_micros, month_ends(tx))):
        raise ValueError("monthly totals can only tell the values at month ends")
    rows = rows.where(F.col(CUSTOMER).isNotNull() & (F.col("_t") <= ends[-1])).withColumn("_x", F.col("_t").cast("double"))
    # Microseconds are whole numbers that doubles hold exactly; an instant belongs to the interval that it ends.
    cuts = [float("-inf"), *(float(e + 1) for e in ends[:-1]), float("inf")]
    placed = (Bucketizer(splits=cuts, inputCol="_x", outputCol="_k").transform(rows) if len(ends) > 1 else rows.withColumn("_k", F.lit(0.0)))
    parts = placed.groupBy(CUSTOMER, F.col("_k").cast("int").alias("_k")).agg(F.max("_t").alias("_t"), F.sum("_n").alias("_n"), F.sum("_a").alias("_a"))
    # A customer has at most one row per instant here.
    by_time = Window.partitionBy(CUSTOMER).orderBy("_k")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    totals = parts.select(CUSTOMER, "_k", F.max("_t").over(so_far).alias("_t"), F.sum("_n").over(so_far).alias("Frequency"),
                          F.coalesce(F.sum("_a").over(so_far), F.lit(0.0)).alias("Monetary"), F.lead("_k", 1, len(ends)).over(by_time).alias("_next"))
    # The totals hold until the customer's next interval.
    totals = totals.withColumn("_k", F.explode(F.sequence("_k", F.col("_next") - 1)))
    end = F.get(F.array(*map(F.lit, ends)), F.col("_k"))
    return totals.select(F.timestamp_micros(end).alias("as_of"), CUSTOMER, F.floor((end - F.col("_t")) / F.lit(tf.MICROS_PER_DAY)).cast("bigint").alias("Recency"),
                         "Frequency", "Monetary")
