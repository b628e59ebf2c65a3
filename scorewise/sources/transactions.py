"""Typed loading of the raw transaction export.

The export is read with an explicit schema.  Rows whose time text is present
but unusable, and rows of a CSV export with an unreadable number, go to a
quarantine table with the raw text and a reason instead of failing the load; missing times (NULL, empty, NA, N/A, null) stay in the
typed table as NULL.  The load reconciles row counts before it reports success.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise import schemas
from scorewise.functions import numeric
from scorewise.functions import time as tf
from scorewise.sources.csv_export import UNREADABLE, read_csv_export
from scorewise.sources.tables import is_csv, read_transaction_export, spread_across_cores

QUARANTINE_REASON = "unparsable_transaction_time"
UNREADABLE_REASON = "unreadable_fields"


def typed_transactions(raw: DataFrame) -> DataFrame:
    """Typed rows: UTC timestamp, NaN amounts as NULL, int codes; rows with bad time text removed."""
    t = F.col("TransactionStartTime")
    return raw.where(tf.event_time_status(t) != tf.STATUS_INVALID).select(
        *[c for c in raw.columns if c not in ("Amount", "TransactionStartTime", "PricingStrategy", "FraudResult")],
        numeric.nan_to_null("Amount").alias("Amount"),
        tf.parse_event_time(t).alias("TransactionStartTime"),
        F.col("PricingStrategy").cast("int").alias("PricingStrategy"),
        F.col("FraudResult").cast("int").alias("FraudResult"),
    ).select(*[f.name for f in schemas.TRANSACTIONS.fields])


def quarantined_transactions(raw: DataFrame) -> DataFrame:
    """Rows whose time text is present but unusable, as stored, with the raw text and a reason."""
    t = F.col("TransactionStartTime")
    return raw.where(tf.event_time_status(t) == tf.STATUS_INVALID).select(
        "*", t.alias("raw_time_text"), F.lit(QUARANTINE_REASON).alias("reason"))


@dataclass
class LoadReport:
    typed_path: str
    quarantine_path: str
    n_input: int
    n_typed: int
    n_quarantined: int


def load_transactions(spark: SparkSession, source_path: str, output_dir: str) -> LoadReport:
    """Write the typed table and the quarantine under ``output_dir`` and reconcile the counts."""
    source = read_csv_export(spark, source_path) if is_csv(source_path) else read_transaction_export(spark, source_path)
    # Parsing and writing are per-row work: a one-split export is spread over the cores first.
    raw = spread_across_cores(source)
    typed_path, quarantine_path = f"{output_dir}/transactions", f"{output_dir}/quarantine"
    good, unreadable = raw, None
    if UNREADABLE in raw.columns:
        good = raw.where(F.size(UNREADABLE) == 0).drop(UNREADABLE)
        unreadable = raw.where(F.size(UNREADABLE) > 0).withColumns({"raw_fields": F.array_join(UNREADABLE, "; "), "reason": F.lit(UNREADABLE_REASON)}).drop(UNREADABLE)
    typed_transactions(good).write.mode("overwrite").parquet(typed_path)
    quarantine = quarantined_transactions(good)
    if unreadable is not None:
        quarantine = quarantine.unionByName(unreadable, allowMissingColumns=True)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    n_in = source.count()
    n_typed = spark.read.parquet(typed_path).count()
    n_q = spark.read.parquet(quarantine_path).count()
    if n_in != n_typed + n_q:
        raise RuntimeError(f"load does not reconcile: {n_in} input rows, {n_typed} typed, {n_q} quarantined")
    return LoadReport(typed_path, quarantine_path, n_in, n_typed, n_q)
