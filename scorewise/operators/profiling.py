"""Exploratory profiling of the transaction table.

Every summary is an aggregation that Spark can combine map-side: wide
summaries are computed in one pass and reshaped with ``unpivot``; quantiles
use the distributed selection of :mod:`scorewise.operators.quantiles`.  One-row
statistics that later steps need (bounds, fences) travel as scalar subqueries,
so no result is pulled to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewise.functions import numeric
from scorewise.functions import time as tf
from scorewise.operators.quantiles import exact_quantiles

NUMERIC_COLUMNS = ("Amount", "Value", "PricingStrategy", "FraudResult")
COUNTED_COLUMNS = ("FraudResult", "ProductCategory", "ChannelId", "ProviderId", "PricingStrategy")
DISTINCT_COLUMNS = ("ChannelId", "ProviderId", "ProductCategory", "PricingStrategy",
                    "CurrencyCode", "CountryCode")
TOP_VALUE_COLUMNS = ("ProductId", "ProductCategory", "ChannelId", "ProviderId", "PricingStrategy")
FRAUD_RATE_COLUMNS = ("ProductCategory", "ChannelId", "ProviderId")
QUARTILES = (0.25, 0.5, 0.75)


def _long_text(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., column_name, value) with every value as text."""
    cast = df.select(*keep, *[numeric.as_text(c).alias(c) for c in columns])
    return cast.unpivot(list(keep), list(columns), "column_name", "value")


def _usable(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.when(x.isNotNull() & ~F.isnan(x), x)


# ---------------------------------------------------------------------------
# Shape, nulls, distinct values, counts
# ---------------------------------------------------------------------------

def table_profile(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, Spark SQL type, row and column counts."""
    schema_rows = [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    cols = spark.createDataFrame(schema_rows, "column_name string, position int, data_type string")
    n_rows = df.select(F.count(F.lit(1))).scalar()
    return cols.select("column_name", "position", "data_type", n_rows.alias("n_rows"),
                       F.lit(len(schema_rows)).cast("int").alias("n_columns"))


def missing_values(df: DataFrame) -> DataFrame:
    """Null (or NaN for doubles) count and percentage per column, in one pass."""
    def missing(f: T.StructField) -> Column:
        c = F.col(f.name)
        cond = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cond = cond | F.isnan(c)
        return F.count_if(cond).alias(f.name)

    names = [f.name for f in df.schema.fields]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[missing(f) for f in df.schema.fields])
    long = wide.unpivot(["_rows"], names, "column_name", "n_missing")
    return long.select("column_name", F.col("n_missing").cast("bigint").alias("n_missing"),
                       (F.lit(100.0) * numeric.ratio("n_missing", "_rows")).alias("pct_missing"))


def distinct_values(df: DataFrame, columns: Sequence[str] = DISTINCT_COLUMNS) -> DataFrame:
    """Distinct values (as text, NULL included) of each column."""
    return _long_text(df, columns).distinct()


def value_counts(df: DataFrame, columns: Sequence[str] = COUNTED_COLUMNS) -> DataFrame:
    """Rows per non-null value of each column, values as text."""
    return (_long_text(df, columns).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))


def value_shares(df: DataFrame, columns: Sequence[str] = COUNTED_COLUMNS) -> DataFrame:
    """value_counts plus each value's share of the column's non-null rows."""
    counts = value_counts(df, columns)
    total = F.sum("count").over(Window.partitionBy("column_name"))
    return counts.withColumn("share", F.col("count") / total)


def top_values(df: DataFrame, columns: Sequence[str] = TOP_VALUE_COLUMNS, k: int = 10) -> DataFrame:
    """The k most frequent values of each column; ties by value in text order."""
    counts = value_counts(df, columns)
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("column_name", F.col("rank").cast("int"), "value", "count"))


def fraud_rate_by_category(df: DataFrame, columns: Sequence[str] = FRAUD_RATE_COLUMNS) -> DataFrame:
    """Rows, fraud rows and fraud rate per value (NULL is its own value) of each column."""
    long = _long_text(df, columns, keep=["FraudResult"])
    return (long.groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("FraudResult") == 1).alias("n_fraud"))
            .withColumn("fraud_rate", numeric.ratio("n_fraud", "n_rows")))


def time_range(df: DataFrame) -> DataFrame:
    """Earliest and latest valid time, and rows with ok, missing and invalid time text."""
    t = tf.parse_event_time("TransactionStartTime")
    status = tf.event_time_status("TransactionStartTime")
    return df.agg(F.min(t).alias("first_time"), F.max(t).alias("last_time"),
                  F.count_if(status == tf.STATUS_OK).alias("n_ok"),
                  F.count_if(status == tf.STATUS_MISSING).alias("n_missing"),
                  F.count_if(status == tf.STATUS_INVALID).alias("n_invalid"))


# ---------------------------------------------------------------------------
# Numeric summaries
# ---------------------------------------------------------------------------

def _summary(long: DataFrame, by: Sequence[str]) -> DataFrame:
    """count, mean, std, min, quartiles, max of ``_x`` per group of ``by``."""
    x = F.col("_x")
    moments = long.groupBy(*by).agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), F.max(x).alias("max"))
    quarts = exact_quantiles(long, "_x", QUARTILES, by=by).drop("n")
    return (moments.join(quarts, on=list(by), how="left")
            .select(*by, "count", "mean", "std", "min", F.col("q0").alias("q25"),
                    F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max"))


def describe_numeric(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Per column: count, mean, sample std, min, interpolated quartiles and max."""
    wide = df.select(*[_usable(c).alias(c) for c in columns])
    long = wide.unpivot([], list(columns), "column_name", "_x")
    summary = _summary(long, ["column_name"])
    # Columns with no usable value still get a row (count 0, NULL statistics).
    names = long.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(summary, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    "mean", "std", "min", "q25", "q50", "q75", "max"))


def describe_category_amount(df: DataFrame, category: str = "ProductCategory",
                             value: str = "Amount") -> DataFrame:
    """The amount summary within each non-null category (exact text)."""
    long = df.where(F.col(category).isNotNull()).select(category, _usable(value).alias("_x"))
    return _summary(long, [category]).withColumn("count", F.col("count").cast("bigint"))


def correlation_matrix(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Pearson correlation and pair count for every ordered pair, over pairwise complete rows."""
    usable = df.select(*[_usable(c).alias(c) for c in columns])
    aggs = []
    for i, x in enumerate(columns):
        for y in columns[i:]:
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
            key = f"{x}__{y}"
            aggs += [F.count_if(both).alias(f"n__{key}"),
                     F.covar_pop(xs, ys).alias(f"cov__{key}"),
                     F.stddev_pop(xs).alias(f"sx__{key}"),
                     F.stddev_pop(ys).alias(f"sy__{key}")]
    stats = usable.agg(*aggs)
    rows = []
    for i, x in enumerate(columns):
        for j, y in enumerate(columns):
            a, b = (x, y) if i <= j else (y, x)
            key = f"{a}__{b}"
            n, cov, sx, sy = (F.col(f"{p}__{key}") for p in ("n", "cov", "sx", "sy"))
            defined = (n >= 2) & (sx > 0) & (sy > 0)
            r = F.lit(1.0) if x == y else F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / (sx * sy)))
            rows.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                                 F.when(defined, r).alias("corr"), n.cast("bigint").alias("n_pairs")))
    return stats.select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------------------
# Distribution shapes behind the report's figures
# ---------------------------------------------------------------------------

def histogram(values: DataFrame, bins: int = 50) -> DataFrame:
    """Counts of ``_x`` in ``bins`` equal bins over [min, max]; the maximum is in the last bin.

    A zero range is widened to [x - 0.5, x + 0.5]; empty bins are included.
    """
    spark = values.sparkSession
    x = F.col("_x")
    bounds = values.agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
    bounds = bounds.select(
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))
    b = bounds.select(F.struct("lo", "hi").alias("b")).scalar()
    lo, hi = b["lo"], b["hi"]
    width = (hi - lo) / F.lit(float(bins))
    counted = (values.select(F.least(F.floor((x - lo) / width), F.lit(bins - 1)).cast("int").alias("bin"))
               .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counted, "bin", "left").where(lo.isNotNull())
            .select("bin", (lo + F.col("bin") * width).alias("lower"),
                    (lo + (F.col("bin") + 1) * width).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def amount_histogram(df: DataFrame, bins: int = 50) -> DataFrame:
    return histogram(df.select(_usable("Amount").alias("_x")).where(F.col("_x").isNotNull()), bins)


def value_log_histogram(df: DataFrame, bins: int = 50) -> DataFrame:
    v = F.col("Value").cast("double")
    return histogram(df.where(v > 0).select(F.log10(v).alias("_x")), bins)


# exp(-z^2 / 2) underflows to exactly 0.0 in double precision beyond this many bandwidths.
_KERNEL_REACH = 39.0


def kde(values: DataFrame, points: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian density of ``_x`` on ``points`` grid points, also scaled to histogram counts.

    Bandwidth is Scott's rule, ``s * n^(-1/5)``.  Each distinct value adds
    its kernel, times its number of rows, to the grid points within reach (beyond it the kernel is exactly 0 in double
    precision); the per-point sums are combined map-side before the shuffle.
    Fewer than 2 values, or all equal: no rows.
    """
    spark = values.sparkSession
    x = F.col("_x")
    st = values.agg(F.count(x).alias("n"), F.stddev_samp(x).alias("s"),
                    F.min(x).alias("lo"), F.max(x).alias("hi"))
    st = st.where((F.col("n") >= 2) & (F.col("hi") > F.col("lo")))
    st = st.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    st = st.withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(float(points - 1)))
    s = st.select(F.struct("n", "h", "lo", "hi", "step").alias("s")).scalar()
    n, h, lo, hi, step = s["n"], s["h"], s["lo"], s["hi"], s["step"]
    k_from = F.greatest(F.ceil((x - h * _KERNEL_REACH - lo) / step), F.lit(0)).cast("int")
    k_to = F.least(F.floor((x + h * _KERNEL_REACH - lo) / step), F.lit(points - 1)).cast("int")
    distinct = values.where(x.isNotNull()).groupBy("_x").agg(F.count(F.lit(1)).alias("_w"))
    near = distinct.select(x, "_w", F.explode(F.sequence(k_from, k_to)).alias("point")).where(h > 0)
    t = lo + F.col("point") * step
    sums = near.groupBy("point").agg(F.sum(F.col("_w") * F.exp(-F.pow((t - x) / h, 2) / 2.0)).alias("_k"))
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    norm = F.lit(1.0) / (n * h * F.lit(math.sqrt(2.0 * math.pi)))
    out = grid.join(sums, "point", "left").where(n.isNotNull())
    density = norm * F.coalesce("_k", F.lit(0.0))
    return out.select("point", (lo + F.col("point") * step).alias("t"), density.alias("density"),
                      (density * n * (hi - lo) / F.lit(float(bins))).alias("scaled"))


def amount_kde(df: DataFrame, points: int = 200, bins: int = 50) -> DataFrame:
    """Density of usable amounts, drawn over the amount histogram."""
    vals = df.select(_usable("Amount").alias("_x")).where(F.col("_x").isNotNull())
    return kde(vals, points, bins)


def value_log_kde(df: DataFrame, points: int = 200, bins: int = 50) -> DataFrame:
    """Density of log10(Value) for positive values, drawn over the log-value histogram."""
    v = F.col("Value").cast("double")
    return kde(df.where(v > 0).select(F.log10(v).alias("_x")), points, bins)


def boxplot_outliers(df: DataFrame) -> DataFrame:
    """Rows whose Amount lies beyond 1.5 IQR of the quartiles, with the whisker ends."""
    x = F.col("_x")
    vals = df.select("TransactionId", "CustomerId", _usable("Amount").alias("_x")).where(x.isNotNull())
    q = exact_quantiles(vals, "_x", (0.25, 0.75))
    fences = q.select((F.col("q0") - 1.5 * (F.col("q1") - F.col("q0"))).alias("low"),
                      (F.col("q1") + 1.5 * (F.col("q1") - F.col("q0"))).alias("high"))
    f = fences.select(F.struct("low", "high").alias("f")).scalar()
    whisk = vals.agg(F.min(F.when(x >= f["low"], x)).alias("lw"),
                     F.max(F.when(x <= f["high"], x)).alias("uw"))
    w = whisk.select(F.struct("lw", "uw").alias("w")).scalar()
    return (vals.where((x < f["low"]) | (x > f["high"]))
            .select("TransactionId", "CustomerId", x.alias("Amount"),
                    F.when(x < f["low"], F.lit("low")).otherwise(F.lit("high")).alias("side"),
                    w["lw"].alias("lower_whisker"), w["uw"].alias("upper_whisker")))


# ---------------------------------------------------------------------------
# Filters, previews and activity profiles
# ---------------------------------------------------------------------------

def filter_category(df: DataFrame, category: str = "financial_services") -> DataFrame:
    """Rows whose ProductCategory equals ``category`` exactly."""
    return df.where(F.col("ProductCategory") == F.lit(category))


def sign_split(df: DataFrame, category: str = "financial_services") -> DataFrame:
    """Counts and totals of negative (credit) and positive (debit) amounts in one category."""
    a = F.col("Amount")
    usable = a.isNotNull() & ~F.isnan(a)
    return filter_category(df, category).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(usable & (a < 0)).alias("n_negative"),
        F.coalesce(F.sum(F.when(usable & (a < 0), a)), F.lit(0.0)).alias("sum_negative"),
        F.count_if(usable & (a > 0)).alias("n_positive"),
        F.coalesce(F.sum(F.when(usable & (a > 0), a)), F.lit(0.0)).alias("sum_positive"),
        F.count_if(usable & (a == 0)).alias("n_zero"),
        F.count_if(~usable).alias("n_missing"))


def preview_rows(df: DataFrame, n: int = 5, key: str = "TransactionId") -> DataFrame:
    """All rows of the ``n`` smallest distinct keys; independent of file order.

    The smallest keys come from a top-k (each task keeps its own k smallest, no shuffle of all keys).
    Where repeated keys crowd out distinct ones, the next top-k starts after the largest key found, so
    the driver never holds more than k of them at once. The preview is then a range filter on the
    key, which Parquet statistics can use to skip row groups.
    """
    smallest, keys = [], df.select(key).where(F.col(key).isNotNull())
    while len(smallest) < n:
        rest = keys.where(F.col(key) > F.lit(smallest[-1])) if smallest else keys
        found = list(dict.fromkeys(r[0] for r in rest.orderBy(key).limit(4 * n).collect()))
        if not found:
            break
        smallest += found
    if not smallest:
        return df.limit(0)
    return df.where(F.col(key) <= F.lit(smallest[:n][-1]))


def hourly_activity_profile(df: DataFrame) -> DataFrame:
    """Per UTC hour 0..23: rows, customers, amount total, fraud rows and rate."""
    t = tf.parse_event_time("TransactionStartTime")
    rows = df.select(tf.utc_hour(t).alias("hour"), "CustomerId",
                     numeric.nan_to_null("Amount").alias("_a"), "FraudResult").where(F.col("hour").isNotNull())
    per_hour = rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_transactions"), F.count_distinct("CustomerId").alias("n_customers"),
        F.sum("_a").alias("total_amount"), F.count_if(F.col("FraudResult") == 1).alias("n_fraud"))
    hours = df.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(per_hour, "hour", "left").select(
        "hour", F.coalesce("n_transactions", F.lit(0)).cast("bigint").alias("n_transactions"),
        F.coalesce("n_customers", F.lit(0)).cast("bigint").alias("n_customers"),
        F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
        F.coalesce("n_fraud", F.lit(0)).cast("bigint").alias("n_fraud"),
        numeric.ratio("n_fraud", "n_transactions").alias("fraud_rate"))


# ---------------------------------------------------------------------------
# Approximate summaries for very large tables
# ---------------------------------------------------------------------------

APPROX_PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_amount_quantiles(df: DataFrame, probs: Sequence[float] = APPROX_PERCENTILES,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of Amount (rank error at most n / accuracy)."""
    vals = df.select(_usable("Amount").alias("_x")).where(F.col("_x").isNotNull())
    q = vals.agg(F.percentile_approx("_x", list(probs), accuracy).alias("qs"))
    return q.select(F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                                          F.col("qs").alias("value"))))


def approx_distinct_customers(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per category and overall; missing ones don't count."""
    per = (df.rollup("ProductCategory")
           .agg(F.approx_count_distinct("CustomerId", rsd).cast("double").alias("n_customers_estimate"),
                F.grouping("ProductCategory").alias("_total")))
    # Rows of a NULL category count only towards the whole-table row.
    return (per.where((F.col("_total") == 1) | F.col("ProductCategory").isNotNull())
            .select(F.when(F.col("_total") == 1, F.lit(None).cast("string"))
                    .otherwise(F.col("ProductCategory")).alias("scope"), "n_customers_estimate"))
