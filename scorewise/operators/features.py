"""Customer features computed from transactions.

All customer-level features are single-key aggregations on ``CustomerId``.
Spark's partial (map-side) aggregation collapses each customer's rows inside
every input partition before the shuffle, so a customer holding a large share
of all rows costs one row per partition in the exchange, not millions.

Conventions shared by every operator here:

* the grouping key is the exact ``CustomerId`` text; NULL keys form no row;
* amounts that are NULL or NaN are skipped; undefined statistics become 0;
* times come from :func:`scorewise.functions.time.parse_event_time`;
* Recency is anchored on the latest valid time in the data, taken over *all*
  rows, including rows whose ``CustomerId`` is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewise.functions import numeric
from scorewise.functions import time as tf

CUSTOMER = "CustomerId"
CATEGORY_COLUMNS = ("ChannelId", "ProductCategory", "PricingStrategy", "ProviderId")

_AMOUNT = "_amount"
_VALUE = "_value"
_TIME = "_event_time"
_LAST = "_last_seen"
_WIDE = "_wide"


def with_event_time(tx: DataFrame, time_col: str = "TransactionStartTime",
                    out: str = "event_time") -> DataFrame:
    """Add the parsed UTC instant of ``time_col`` (NULL when missing or invalid)."""
    return tx.withColumn(out, tf.parse_event_time(time_col))


def _prepared(tx: DataFrame) -> DataFrame:
    return tx.select(
        "*",
        numeric.nan_to_null("Amount").alias(_AMOUNT),
        F.col("Value").cast("double").alias(_VALUE),
        tf.parse_event_time("TransactionStartTime").alias(_TIME),
    )


def amount_statistics() -> list[Column]:
    """The eight per-customer amount and value measures; undefined ones are 0."""
    a, v = F.col(_AMOUNT), F.col(_VALUE)
    return [
        F.count(F.lit(1)).alias("Total_Transactions"),
        F.coalesce(F.sum(a), F.lit(0.0)).alias("Total_Amount"),
        F.coalesce(F.avg(a), F.lit(0.0)).alias("Average_Amount"),
        F.coalesce(F.stddev_samp(a), F.lit(0.0)).alias("Amount_std"),
        F.coalesce(F.min(a), F.lit(0.0)).alias("Amount_min"),
        F.coalesce(F.max(a), F.lit(0.0)).alias("Amount_max"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias("Value_sum"),
        F.coalesce(F.avg(v), F.lit(0.0)).alias("Value_mean"),
    ]


def _rfm_measures() -> list[Column]:
    return [
        F.max(_TIME).alias(_LAST),
        F.count(F.lit(1)).alias("Frequency"),
        F.coalesce(F.sum(_AMOUNT), F.lit(0.0)).alias("Monetary"),
    ]


def _mode_measures(columns: Sequence[str] = CATEGORY_COLUMNS) -> list[Column]:
    # Most frequent non-null value; ties go to the smallest value.  PricingStrategy
    # stays numeric so that its ties are broken in numeric order.
    out = []
    for c in columns:
        m = F.mode(F.col(c), deterministic=True)
        out.append((m.cast("int") if c == "PricingStrategy" else m).alias(c))
    return out


def latest_valid_time(tx: DataFrame) -> Column:
    """The latest valid transaction time over all rows, as a scalar subquery.

    A global max combines map-side to one value per task, so computing it
    costs one pass over the time column only.
    """
    return tx.select(F.max(tf.parse_event_time("TransactionStartTime"))).scalar()


def customer_rollup(tx: DataFrame, measures: list[Column], with_recency: bool) -> DataFrame:
    """One aggregation over the rows of non-null customers, keyed by CustomerId.

    With ``with_recency`` the result gains Recency: whole days from the
    customer's latest valid time to the latest valid time of *all* rows,
    including rows whose CustomerId is NULL.
    """
    prepared = _prepared(tx)
    per_customer = prepared.where(F.col(CUSTOMER).isNotNull()).groupBy(CUSTOMER).agg(*measures)
    if not with_recency:
        return per_customer
    return per_customer.withColumn("Recency", tf.whole_days_between(F.col(_LAST), latest_valid_time(tx)))


def rfm(tx: DataFrame, as_of=None) -> DataFrame:
    """CustomerId, Recency (whole days to the data's latest time), Frequency, Monetary.

    With ``as_of`` (a datetime or timestamp text with an offset) the table is the
    one that would have been computed at that instant: only rows with a valid
    time at or before it count, and Recency is measured up to ``as_of``.
    Snapshots of different days can then be compared.
    """
    if as_of is None:
        return (customer_rollup(tx, _rfm_measures(), with_recency=True)
                .select(CUSTOMER, "Recency", "Frequency", "Monetary"))
    cut = F.lit(as_of).cast("timestamp")
    seen = tx.where(tf.parse_event_time("TransactionStartTime") <= cut)
    rolled = customer_rollup(seen, _rfm_measures(), with_recency=False)
    return rolled.select(CUSTOMER, tf.whole_days_between(F.col(_LAST), cut).alias("Recency"),
                         "Frequency", "Monetary")


def customer_totals(tx: DataFrame, spec: Sequence[tuple] = ()) -> DataFrame:
    """What rfm() and, with ``spec``, customer_wide_features() need of each customer, from one pass over the transactions.

    Rows without a CustomerId form a row too, since their times count for Recency. Store the result: rfm_of_totals()
    reads it twice.
    """
    wide = [F.struct(*_wide_measures(spec)).alias(_WIDE)] if spec else []
    return _prepared(tx).groupBy(CUSTOMER).agg(*_rfm_measures(), *wide)


def rfm_of_totals(totals: DataFrame) -> DataFrame:
    """rfm() of the transactions behind customer_totals()."""
    latest = totals.select(F.max(_LAST)).scalar()
    return totals.where(F.col(CUSTOMER).isNotNull()).select(
        CUSTOMER, tf.whole_days_between(F.col(_LAST), latest).alias("Recency"), "Frequency", "Monetary")


def wide_features_of_totals(totals: DataFrame) -> DataFrame:
    """customer_wide_features() of the transactions behind customer_totals(), which had a specification."""
    return totals.where(F.col(CUSTOMER).isNotNull()).select(CUSTOMER, f"{_WIDE}.*")


def customer_aggregates(tx: DataFrame) -> DataFrame:
    """Count, sum, mean, sample std, min and max of Amount, and sum and mean of Value."""
    return customer_rollup(tx, amount_statistics(), with_recency=False)


def customer_rfm_categories(tx: DataFrame) -> DataFrame:
    """RFM plus each customer's most frequent channel, category, pricing code and provider.

    Input without a transaction time column is returned unchanged: there is
    nothing to anchor Recency on.
    """
    if "TransactionStartTime" not in tx.columns:
        return tx
    return (customer_rollup(tx, _rfm_measures() + _mode_measures(), with_recency=True)
            .select(CUSTOMER, "Recency", "Frequency", "Monetary", *CATEGORY_COLUMNS))


def customer_profile(tx: DataFrame) -> DataFrame:
    """Dashboard view: amount statistics, RFM, modal categories, accounts, last time."""
    measures = (amount_statistics() + _rfm_measures() + _mode_measures()
                + [F.count_distinct("AccountId").alias("n_accounts")])
    rolled = customer_rollup(tx, measures, with_recency=True)
    return rolled.select(
        CUSTOMER, "Total_Transactions", "Total_Amount", "Average_Amount", "Amount_std",
        "Amount_min", "Amount_max", "Value_sum", "Value_mean", "Recency", "Frequency",
        "Monetary", *CATEGORY_COLUMNS, "n_accounts", F.col(_LAST).alias("last_seen"))


def calendar_features(tx: DataFrame, key: str = "TransactionId") -> DataFrame:
    """Per row: UTC hour, day of month, month and year of the transaction time."""
    t = tf.parse_event_time("TransactionStartTime")
    return tx.select(
        key,
        tf.utc_hour(t).alias("TransactionHour"),
        tf.utc_day_of_month(t).alias("TransactionDay"),
        tf.utc_month(t).alias("TransactionMonth"),
        tf.utc_year(t).alias("TransactionYear"),
    )


def parse_times(tx: DataFrame, key: str = "TransactionId") -> DataFrame:
    """Per row: the raw time text, its UTC instant and whether it is ok, missing or invalid."""
    raw = F.col("TransactionStartTime")
    return tx.select(key, raw.alias("raw"), tf.parse_event_time(raw).alias("event_time"),
                     tf.event_time_status(raw).alias("status"))


# ---------------------------------------------------------------------------
# Wide features: a feature specification table drives the aggregation.
# ---------------------------------------------------------------------------

WIDE_EXTRA = "FraudResult_max"


def _wide_expr(statistic: str, source_column: str, source_value: str | None) -> Column:
    a, v = F.col(_AMOUNT), F.col(_VALUE)
    base = {"Amount": a, "Value": v}
    if statistic == "count":
        return F.count(F.lit(1)).cast("double")
    if statistic == "count_equal":
        return F.count_if(F.col(source_column).cast("string") == F.lit(source_value)).cast("double")
    if statistic == "mean_hour":
        return F.coalesce(F.avg(tf.utc_hour(F.col(_TIME))), F.lit(0.0))
    if source_column not in base:
        raise ValueError(f"unsupported feature source column {source_column!r}")
    x = base[source_column]
    agg = {"sum": F.sum, "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    if statistic not in agg:
        raise ValueError(f"unsupported feature statistic {statistic!r}")
    return F.coalesce(agg[statistic](x), F.lit(0.0)).cast("double")


def _wide_measures(spec: Sequence[tuple]) -> list[Column]:
    return [*(_wide_expr(stat, src, val).alias(name) for name, src, val, stat in spec),
            F.max("FraudResult").cast("double").alias(WIDE_EXTRA)]


def customer_wide_features(tx: DataFrame, spec: Sequence[tuple]) -> DataFrame:
    """The wide model's features per customer, named and ordered as in ``spec``.

    ``spec`` holds ``(feature, source_column, source_value, statistic)`` tuples in
    model order (see :func:`feature_spec_rows`).  ``FraudResult_max`` follows them.
    """
    rolled = customer_rollup(tx, _wide_measures(spec), with_recency=False)
    return rolled.select(CUSTOMER, *[name for name, *_ in spec], WIDE_EXTRA)


def feature_spec_rows(spec_df: DataFrame) -> list[tuple]:
    """The feature specification in model order.

    The specification is metadata: one row per model input (26 for the wide
    model), so reading it on the driver to build the plan is bounded.
    """
    rows = (spec_df.select("position", "feature", "source_column", "source_value", "statistic")
            .orderBy("position").collect())
    if len(rows) > 10_000:
        raise ValueError("feature specification is unexpectedly large")
    return [(r.feature, r.source_column, _counted_value(r), r.statistic) for r in rows]


def _counted_value(row) -> str | None:
    """The value a count feature counts; a missing entry is read from the feature's name.

    Count features are named ``<source_column>_<value>_sum``.
    """
    if row.statistic != "count_equal" or row.source_value is not None:
        return row.source_value
    prefix, suffix = f"{row.source_column}_", "_sum"
    if row.feature.startswith(prefix) and row.feature.endswith(suffix):
        return row.feature[len(prefix):-len(suffix)]
    raise ValueError(f"count feature {row.feature!r} names no value to count")
