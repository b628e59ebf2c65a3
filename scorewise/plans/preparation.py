"""Data preparation jobs: typed loading, imputation, one-hot coding, fraud-score ROC, EDA report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.operators import cleaning
from scorewise.operators import evaluation as ev
from scorewise.operators import profiling as prof
from scorewise.operators.preprocessing import MedianImputer, ModeImputer, OneHotCoder
from scorewise.plans.sql_common import AMOUNT_SQL, EVENT_TIME_SQL
from scorewise.plans.store import OUTPUT_GENERATION
from scorewise.session import fingerprint, workspace_path
from scorewise.sources import transactions as txs
from scorewise.sources.tables import read_transactions, transactions_path

CATEGORIES = ["ChannelId", "ProductCategory", "PricingStrategy", "ProviderId"]


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into a typed transaction table (bad time text quarantined); the typed rows."""
    source = transactions_path(spark, data_dir)
    key = fingerprint(read_transactions(spark, data_dir), OUTPUT_GENERATION)
    out = workspace_path(spark, "outputs", "load_transactions", key)
    report = txs.load_transactions(spark, source, out)
    return spark.read.parquet(report.typed_path)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct cleaned transactions, with their copies counted and conflicting versions flagged; the written rows."""
    key = fingerprint(read_transactions(spark, data_dir), OUTPUT_GENERATION)
    path = workspace_path(spark, "outputs", "clean_transactions", key)
    cleaning.clean_transactions(load_transactions(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_CLEAN_CATEGORY_SQL = "translate(trim(ProductCategory, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

CLEAN_TRANSACTIONS_SQL = f"""
WITH typed AS (
  SELECT * REPLACE ({AMOUNT_SQL} AS Amount, {EVENT_TIME_SQL} AS TransactionStartTime, CAST(PricingStrategy AS INTEGER) AS PricingStrategy,
         CAST(FraudResult AS INTEGER) AS FraudResult,
         CASE WHEN {_CLEAN_CATEGORY_SQL} IN ('airtime', 'data_bundles', 'financial_services', 'movies', 'other', 'ticket', 'transport', 'tv', 'utility_bill')
              THEN {_CLEAN_CATEGORY_SQL} ELSE ProductCategory END AS ProductCategory,
         translate(trim(CurrencyCode, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS CurrencyCode)
  FROM transactions
  WHERE TransactionStartTime IS NULL OR TransactionStartTime IN ('', 'NA', 'N/A', 'null') OR {EVENT_TIME_SQL} IS NOT NULL),
copies AS (SELECT *, count(*) AS n_copies FROM typed GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY TransactionId) > 1 AS conflicting FROM copies
"""


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and Value with NULL and NaN replaced by the column median."""
    tx = read_transactions(spark, data_dir)
    model = MedianImputer(inputCols=["Amount", "Value"], outputCols=["_amount", "_value"]).fit(tx)
    return model.transform(tx).select("TransactionId", F.col("_amount").alias("Amount"),
                                      F.col("_value").alias("Value"))


IMPUTE_MEDIAN_SQL = f"""
WITH m AS (SELECT quantile_cont({AMOUNT_SQL}, 0.5) AS ma, quantile_cont(CAST("Value" AS DOUBLE), 0.5) AS mv
           FROM transactions)
SELECT TransactionId, coalesce({AMOUNT_SQL}, ma) AS Amount, coalesce(CAST("Value" AS DOUBLE), mv) AS "Value"
FROM transactions, m
"""


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel, category, pricing and provider with NULL replaced by the most frequent value."""
    tx = read_transactions(spark, data_dir)
    outs = [f"_{c}" for c in CATEGORIES]
    model = ModeImputer(inputCols=CATEGORIES, outputCols=outs).fit(tx)
    return model.transform(tx).select("TransactionId", *[F.col(o).alias(c) for o, c in zip(outs, CATEGORIES)])


def _mode_sql(c: str) -> str:
    return f"(SELECT {c} FROM transactions WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"


IMPUTE_MODE_SQL = "SELECT TransactionId, " + ", ".join(
    f"coalesce({c}, {_mode_sql(c)}) AS {c}" for c in CATEGORIES) + " FROM transactions"


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 arrays over the sorted fitted values of channel, category, pricing and provider."""
    tx = read_transactions(spark, data_dir)
    outs = [f"{c}_onehot" for c in CATEGORIES]
    return OneHotCoder(inputCols=CATEGORIES, outputCols=outs).fit(tx).transform(tx).select("TransactionId", *outs)


def _onehot_sql(c: str) -> str:
    cats = f"(SELECT list(DISTINCT {c} ORDER BY {c}) FROM transactions WHERE {c} IS NOT NULL)"
    return (f"list_transform({cats}, lambda v: CAST(coalesce({c} = v, false) AS INTEGER)) AS {c}_onehot")


ONE_HOT_CATEGORIES_SQL = "SELECT TransactionId, " + ", ".join(_onehot_sql(c) for c in CATEGORIES) + \
    " FROM transactions"


def fraud_value_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of transaction value as a score for the fraud flag."""
    tx = read_transactions(spark, data_dir)
    return ev.roc_curve(tx.where(F.col("Value").isNotNull()), "Value", "FraudResult")


FRAUD_VALUE_ROC_CURVE_SQL = """
WITH v AS (SELECT CAST("Value" AS DOUBLE) AS s, FraudResult AS y FROM transactions
           WHERE "Value" IS NOT NULL AND FraudResult IN (0, 1)),
t AS (SELECT count_if(y = 1) AS p, count_if(y = 0) AS n FROM v),
d AS (SELECT s, count_if(y = 1) AS pos, count_if(y = 0) AS neg FROM v GROUP BY s),
c AS (SELECT s, sum(pos) OVER (ORDER BY s DESC) AS pos_ge, sum(neg) OVER (ORDER BY s DESC) AS neg_ge FROM d)
SELECT CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM t WHERE p > 0 AND n > 0
UNION ALL
SELECT s AS threshold, neg_ge / n AS fpr, pos_ge / p AS tpr FROM c, t WHERE p > 0 AND n > 0
"""


def fraud_value_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of transaction value as a fraud score."""
    tx = read_transactions(spark, data_dir)
    return ev.roc_auc(tx.where(F.col("Value").isNotNull()), "Value", "FraudResult")


FRAUD_VALUE_ROC_AUC_SQL = """
WITH v AS (SELECT CAST("Value" AS DOUBLE) AS s, FraudResult AS y FROM transactions
           WHERE "Value" IS NOT NULL AND FraudResult IN (0, 1)),
d AS (SELECT s, count_if(y = 1) AS pos, count_if(y = 0) AS neg FROM v GROUP BY s),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
             AS neg_lt FROM d)
SELECT CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_lt + 0.5 * neg)) / (sum(pos) * sum(neg)) END
         AS auc
FROM c
"""


def approx_fraud_value_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC of value as a fraud score from at most 1000 quantile ranges of the value."""
    tx = read_transactions(spark, data_dir)
    return ev.approx_roc_auc(tx.where(F.col("Value").isNotNull()), "Value", "FraudResult")


# ---------------------------------------------------------------------------
# The exploratory report
# ---------------------------------------------------------------------------

def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory report as one long table: section, item, metric, value (number) and text.

    Sections: shape and types, missing values, numeric summaries, per-category
    amount summaries, value counts, correlations, time range, amount and log-value
    histograms, amount and log-value densities and the box-plot outliers' summary.
    """
    tx = read_transactions(spark, data_dir)

    def long(df: DataFrame, section: str, item: str, metrics: list[str], text: str | None = None) -> DataFrame:
        cast = df.select(F.col(item).cast("string").alias("item"),
                         *[F.col(m).cast("double").alias(m) for m in metrics],
                         (F.col(text).cast("string") if text else F.lit(None).cast("string")).alias("text"))
        return (cast.unpivot(["item", "text"], metrics, "metric", "value")
                .select(F.lit(section).alias("section"), "item", "metric", "value", "text"))

    parts = [
        long(prof.table_profile(spark, tx), "shape", "column_name", ["position", "n_rows", "n_columns"], "data_type"),
        long(prof.missing_values(tx), "missing_values", "column_name", ["n_missing", "pct_missing"]),
        long(prof.describe_numeric(tx), "describe_numeric", "column_name",
             ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        long(prof.describe_category_amount(tx), "describe_category_amount", "ProductCategory",
             ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        long(prof.value_counts(tx).withColumn("item", F.concat_ws("=", "column_name", "value")),
             "value_counts", "item", ["count"]),
        long(prof.correlation_matrix(tx).withColumn("item", F.concat_ws("~", "x", "y")),
             "correlation", "item", ["corr", "n_pairs"]),
        long(prof.time_range(tx).withColumn("item", F.lit("TransactionStartTime"))
             .withColumn("span", F.concat_ws(" / ", F.col("first_time").cast("string"),
                                             F.col("last_time").cast("string"))),
             "time_range", "item", ["n_ok", "n_missing", "n_invalid"], "span"),
        long(prof.amount_histogram(tx), "amount_histogram", "bin", ["lower", "upper", "count"]),
        long(prof.value_log_histogram(tx), "value_log_histogram", "bin", ["lower", "upper", "count"]),
        long(prof.amount_kde(tx), "amount_kde", "point", ["t", "density", "scaled"]),
        long(prof.value_log_kde(tx), "value_log_kde", "point", ["t", "density", "scaled"]),
        long(prof.boxplot_outliers(tx).groupBy("side").agg(
            F.count(F.lit(1)).alias("n_outliers"), F.first("lower_whisker").alias("lower_whisker"),
            F.first("upper_whisker").alias("upper_whisker")), "boxplot_outliers", "side",
            ["n_outliers", "lower_whisker", "upper_whisker"]),
    ]
    return reduce(DataFrame.unionByName, parts)
