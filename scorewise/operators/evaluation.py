"""Model evaluation: ROC curves, exact and approximate ROC-AUC, classification reports.

Exact ROC work needs, for every distinct score, how many positives and
negatives score at or above it.  A single global window would put all scores
in one task, so scores are first cut into ranges with about equally many
distinct scores, wherever they crowd; a small window over the range totals
gives each range's offset, and the running sums inside a range are windows
partitioned by range.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of scores that are ranked apart, and the accuracy of their edges.
RANGES, EDGE_ACCURACY = 2_000, 200_000


def _with_range(df: DataFrame, value: str, ranges: int, accuracy: int) -> DataFrame:
    """Adds _r, the number of one of at most so many ranges with about equally many rows; NaN is in the last.

    The edges are the only values read on the driver.
    """
    # One literal for all shares keeps the plan small.
    shares = F.split(F.lit(" ".join(str(i / ranges) for i in range(1, ranges))), " ").cast("array<double>")
    edges = df.agg(F.percentile_approx(value, shares, accuracy).alias("e")).first()["e"] or []
    splits = sorted({float("-inf"), 0.0, float("inf"), *(e for e in edges if e == e)})  # three at least are needed
    return Bucketizer(splits=splits, inputCol=value, outputCol="_r", handleInvalid="keep").transform(df)


def _score_counts(df: DataFrame, score: str, label: str) -> DataFrame:
    s = F.col(score).cast("double")
    rows = df.where(s.isNotNull() & F.col(label).isin(0, 1)).select(s.alias("_s"), F.col(label).alias("_y"))
    return rows.groupBy("_s").agg(F.count_if(F.col("_y") == 1).alias("_pos"),
                                  F.count_if(F.col("_y") == 0).alias("_neg"))


def _with_counts_above(counts: DataFrame) -> DataFrame:
    """Adds _pos_ge / _neg_ge (score >= s) and totals _P, _N to per-score counts."""
    c = _with_range(counts, "_s", RANGES, EDGE_ACCURACY)
    per_range = c.groupBy("_r").agg(F.sum("_pos").alias("_bp"), F.sum("_neg").alias("_bn"))
    # At most RANGES + 1 rows.
    down = Window.orderBy(F.desc("_r")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    offsets = (per_range.withColumn("_op", F.coalesce(F.sum("_bp").over(down), F.lit(0)))
               .withColumn("_on", F.coalesce(F.sum("_bn").over(down), F.lit(0)))
               .withColumn("_P", F.sum("_bp").over(whole)).withColumn("_N", F.sum("_bn").over(whole)))
    inside = Window.partitionBy("_r").orderBy(F.desc("_s")).rowsBetween(Window.unboundedPreceding, 0)
    return (c.join(F.broadcast(offsets), "_r")
            .withColumn("_pos_ge", F.col("_op") + F.sum("_pos").over(inside))
            .withColumn("_neg_ge", F.col("_on") + F.sum("_neg").over(inside)))


def roc_curve(df: DataFrame, score: str, label: str) -> DataFrame:
    """threshold, fpr, tpr for every distinct score (score >= threshold is positive), plus (NULL, 0, 0).

    No rows when either class is absent.
    """
    pts = _with_counts_above(_score_counts(df, score, label))
    pts = pts.where((F.col("_P") > 0) & (F.col("_N") > 0))
    point = lambda threshold, fpr, tpr: F.struct(threshold.alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr"))
    here = point(F.col("_s"), F.col("_neg_ge") / F.col("_N"), F.col("_pos_ge") / F.col("_P"))
    start = point(F.lit(None).cast("double"), F.lit(0.0), F.lit(0.0))
    # Only the highest score has no other rows at or above it; the curve starts before it.
    highest = (F.col("_pos_ge") == F.col("_pos")) & (F.col("_neg_ge") == F.col("_neg"))
    return pts.select(F.inline(F.when(highest, F.array(start, here)).otherwise(F.array(here))))


def roc_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """n_pos, n_neg and the exact AUC: P(score_pos > score_neg) + 0.5 P(tie)."""
    pts = _with_counts_above(_score_counts(df, score, label))
    # Negatives strictly below s = N - negatives at or above s.
    contrib = F.col("_pos") * ((F.col("_N") - F.col("_neg_ge")) + 0.5 * F.col("_neg"))
    agg = pts.agg(F.sum(contrib).alias("_u"), F.max("_P").alias("_P"), F.max("_N").alias("_N"))
    p, n = F.coalesce("_P", F.lit(0)).cast("bigint"), F.coalesce("_N", F.lit(0)).cast("bigint")
    auc = F.when((p > 0) & (n > 0), F.col("_u") / (p.cast("double") * n.cast("double")))
    return agg.select(p.alias("n_pos"), n.alias("n_neg"), auc.alias("auc"))


def approx_roc_auc(df: DataFrame, score: str, label: str, ranges: int = 1000, accuracy: int = 100_000
                   ) -> DataFrame:
    """n_pos, n_neg and an AUC estimate from scores grouped into at most ``ranges`` quantile ranges.

    Pairs inside one range count as ties; with equal-frequency ranges the error
    is at most about 1 / ranges.
    """
    s = F.col(score).cast("double")
    rows = df.where(s.isNotNull() & F.col(label).isin(0, 1)).select(s.alias("_s"), F.col(label).alias("_y"))
    binned = _with_range(rows, "_s", ranges, accuracy)
    per = binned.groupBy("_r").agg(F.count_if(F.col("_y") == 1).alias("_pos"),
                                   F.count_if(F.col("_y") == 0).alias("_neg"))
    # At most ``ranges`` rows: ranking them in one partition is bounded.
    below = Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    out = per.agg(F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
                  F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))).alias("_u"))
    return out.select(F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
                      F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"),
                      F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                             F.col("_u") / (F.col("n_pos") * F.col("n_neg"))).alias("auc_estimate"))


def classification_report(scored: DataFrame, model: str = "model", label: str = "label",
                          probability: str = "probability", threshold: float = 0.5) -> DataFrame:
    """Per model and class (0, 1): precision, recall, F1 and support; prediction = p > threshold."""
    pred = (F.col(probability) > threshold).cast("int")
    rows = scored.select(model, F.col(label).cast("int").alias("_y"), pred.alias("_p"))
    per = rows.groupBy(model).agg(
        *[F.count_if((F.col("_y") == c) & (F.col("_p") == c)).alias(f"tp{c}") for c in (0, 1)],
        *[F.count_if(F.col("_p") == c).alias(f"pp{c}") for c in (0, 1)],
        *[F.count_if(F.col("_y") == c).alias(f"sup{c}") for c in (0, 1)])
    per_class = F.array(*[F.struct(F.lit(c).alias("class"), F.col(f"tp{c}").alias("tp"),
                                   F.col(f"pp{c}").alias("pp"), F.col(f"sup{c}").alias("sup"))
                          for c in (0, 1)])
    out = per.select(model, F.inline(per_class))
    tp, pp, sup = (F.col(c).cast("double") for c in ("tp", "pp", "sup"))
    precision = F.try_divide(tp, pp)
    recall = F.try_divide(tp, sup)
    f1 = F.when((precision + recall) > 0, 2 * precision * recall / (precision + recall))
    return out.select(model, "class", precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
                      F.col("sup").cast("bigint").alias("support"))
