"""Customer tables that outlive one job: the processed customer export and the incremental RFM table."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.functions import numeric
from scorewise.functions import time as tf
from scorewise.operators import features as feat
from scorewise.plans import training as tr
from scorewise.plans.store import OUTPUT_GENERATION
from scorewise.session import fingerprint, workspace_path
from scorewise.sources.tables import read_transactions, transactions_path

# ---------------------------------------------------------------------------
# Processed customer table
# ---------------------------------------------------------------------------

EXPORT_COLUMNS = ["CustomerId", "Total_Transactions", "Total_Amount", "Average_Amount", "Amount_std", "Amount_min",
                  "Amount_max", "Value_sum", "Value_mean", "Recency", "Frequency", "Monetary", "Cluster",
                  "Risk_Label"]


def processed_customers(spark: SparkSession, tx: DataFrame) -> DataFrame:
    """Aggregates, RFM, cluster and proxy label per customer (label NULL where none was assigned)."""
    measures = feat.amount_statistics() + [F.max("_event_time").alias("_last_seen"),
                                           F.count(F.lit(1)).alias("Frequency"),
                                           F.coalesce(F.sum("_amount"), F.lit(0.0)).alias("Monetary")]
    per = feat.customer_rollup(tx, measures, with_recency=True)
    labels = tr.labelled_customers(spark, tx).select("CustomerId", "Cluster", "Risk_Label")
    return per.join(labels, "CustomerId", "left").select(*EXPORT_COLUMNS)


def export_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed customer table to a folder (replacing it) and return what was read back."""
    tx = read_transactions(spark, data_dir)
    path = workspace_path(spark, "exports", fingerprint(tx, OUTPUT_GENERATION), "customers")
    processed_customers(spark, tx).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Incremental customer RFM table
# ---------------------------------------------------------------------------

class CustomerRfmTable:
    """A customer RFM table kept current by merging transaction batches as they land.

    Layout under ``root``: each merge adds ``batches/merge=<id>``, the BatchIds it applies, and
    ``customers/merge=<id>``, what those batches hold of each customer: first and last time, rows and
    amount.  These values combine by minimum, maximum and sum, so readers fold them by CustomerId and no
    merge rewrites customers that it doesn't touch.  A merge counts once its id is in ``commits``, written
    last: after a stop at any point, a rerun merges the batches of which no committed merge knows.
    One writer merges at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _committed(self, name: str, schema: str) -> DataFrame:
        """The rows of all committed merges in one of the table's two folders."""
        try:
            commits = self.spark.read.schema("merge string").parquet(f"{self.root}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, merge string").parquet(f"{self.root}/{name}")
        # One short row per merge.
        return rows.join(F.broadcast(commits), "merge", "left_semi").drop("merge")

    def merge(self, rows: DataFrame) -> bool:
        """Merge the batches in ``rows`` that are not applied yet; False when there is nothing new.

        Rows without a BatchId are one batch.
        """
        applied = self._committed("batches", "BatchId string")
        new = rows.select("BatchId").join(applied, rows["BatchId"].eqNullSafe(applied["BatchId"]), "left_anti")
        if new.isEmpty():
            return False
        merge = uuid.uuid4().hex
        batches = f"{self.root}/batches/merge={merge}"
        new.distinct().write.parquet(batches)
        listed = self.spark.read.schema("BatchId string").parquet(batches)
        t = tf.parse_event_time("TransactionStartTime")
        # Rows without a customer count for the latest time, so they are kept as one row.
        (rows.join(listed, rows["BatchId"].eqNullSafe(listed["BatchId"]), "left_semi")
         .select("CustomerId", t.alias("_t"), numeric.nan_to_null("Amount").alias("_a")).groupBy("CustomerId")
         .agg(F.min("_t").alias("first_seen"), F.max("_t").alias("last_seen"), F.count(F.lit(1)).alias("Frequency"),
              F.coalesce(F.sum("_a"), F.lit(0.0)).alias("Monetary"))
         .write.parquet(f"{self.root}/customers/merge={merge}"))
        self.spark.createDataFrame([(merge,)], "merge string").coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        return True

    def current(self) -> DataFrame:
        """The table with Recency = whole days from last_seen to the latest time of all merged rows."""
        parts = self._committed("customers", "CustomerId string, first_seen timestamp, last_seen timestamp, "
                                             "Frequency bigint, Monetary double")
        latest = parts.agg(F.max("last_seen")).scalar()
        customers = parts.where(F.col("CustomerId").isNotNull()).groupBy("CustomerId").agg(
            F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
            F.sum("Frequency").alias("Frequency"), F.sum("Monetary").alias("Monetary"))
        return customers.withColumn("Recency", tf.whole_days_between(F.col("last_seen"), latest))


def upsert_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the transaction batches that arrived since the last run into a persistent customer RFM table.

    The table belongs to the path of the transactions, so it goes on when files are added there.
    """
    key = hashlib.sha1(f"{transactions_path(spark, data_dir)} {OUTPUT_GENERATION}".encode()).hexdigest()[:16]
    table = CustomerRfmTable(spark, workspace_path(spark, "tables", "customer_rfm_merges", key))
    table.merge(read_transactions(spark, data_dir))
    return table.current()
