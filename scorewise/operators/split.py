"""Reproducible stratified train/test split with exact class quotas.

``randomSplit`` and ``sampleBy`` give sizes that vary with the data's
partitioning.  Here every row gets a seeded 64-bit hash of its key and each
class sends its ``quota`` lowest-hash rows to test.  Finding the cut does not
sort a whole class in one task: a histogram over the hash's top 12 bits picks
the one bucket that holds each class's cut, and only that bucket's rows are
ranked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_SHIFT = 52  # 64-bit hash -> 4096 ordered buckets
BROADCAST_GROUPS = 1_000_000  # at most so many keys of groups are sent to every executor


def class_quotas(counts: dict[int, int], test_share: float) -> dict[int, int]:
    """Test rows per class: ceil(share * n) in total, split by largest remainder."""
    n = sum(counts.values())
    total = math.ceil(test_share * n - 1e-9)
    exact = {c: total * k / n for c, k in counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quotas.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), c))[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, label: str, key: str, test_share: float = 0.2, seed: int = 42,
                     split_col: str = "split") -> DataFrame:
    """Adds ``split`` ('train' / 'test') with exact per-class test counts; deterministic for a seed."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) > 1000:
        raise ValueError("too many classes for a stratified split")
    if None in counts:
        raise ValueError("labels must not be NULL")
    small = [c for c, k in counts.items() if k < 2]
    if small:
        raise ValueError(f"classes {small} have fewer than 2 members")
    return lowest_hashes(df, label, key, class_quotas(counts, test_share), seed).withColumn(
        split_col, F.when(F.col("in_test"), F.lit("test")).otherwise(F.lit("train"))).drop("in_test")


def lowest_hashes(df: DataFrame, label: str, key: str, quotas: dict, seed: int) -> DataFrame:
    """Adds in_test: true for the quota of rows with the lowest hashes of their key in each class."""
    h = F.xxhash64(F.lit(seed), F.col(key).cast("string"))
    rows = df.withColumn("_h", h).withColumn("_b", F.shiftright("_h", _BUCKET_SHIFT))
    quota = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])

    hist = rows.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_c"))
    # At most 4096 buckets per class, so this window is small.
    w = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_end", F.sum("_c").over(w)).withColumn("_q", quota[F.col(label)])
    cut = (hist.where(F.col("_end") >= F.col("_q"))
           .groupBy(label).agg(F.min(F.struct("_b", "_end", "_c")).alias("_cut"), F.first("_q").alias("_q"))
           .select(label, F.col("_cut._b").alias("_cut_b"),
                   (F.col("_q") - (F.col("_cut._end") - F.col("_cut._c"))).alias("_need")))
    flagged = rows.join(F.broadcast(cut), label, "left")
    in_cut = F.col("_b") == F.col("_cut_b")
    below = F.col("_b") < F.col("_cut_b")
    boundary = flagged.where(in_cut)
    rank = F.row_number().over(Window.partitionBy(label).orderBy("_h", key))
    boundary = boundary.withColumn("_test", rank <= F.col("_need"))
    others = flagged.where(~in_cut | F.col("_cut_b").isNull()).withColumn("_test", F.coalesce(below, F.lit(False)))
    out = boundary.unionByName(others)
    return out.withColumnRenamed("_test", "in_test").drop("_h", "_b", "_cut_b", "_need")


def grouped_split(df: DataFrame, group: str, positive: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds in_test so that all rows of a group are on one side; repeatable for a seed.

    The groups with a positive row and the other groups are split apart, each by the test share to the nearest
    group. Rows without a group (NULL) form one.
    """
    groups = df.groupBy(F.col(group).alias("_key")).agg(F.max(F.coalesce(positive, F.lit(False))).alias("_positive")).persist()
    counts = {r["_positive"]: r["count"] for r in groups.groupBy("_positive").count().collect()}
    quotas = {c: round(test_share * n) for c, n in counts.items()}
    if not quotas:
        return df.withColumn("in_test", F.lit(False))
    # The last test group of either kind tells the side of all others, so only the groups with a positive row are joined.
    place = lambda key: F.struct(F.xxhash64(F.lit(seed), F.col(key).cast("string")).alias("h"), F.col(key).alias("key"))
    tested = lowest_hashes(groups, "_positive", "_key", quotas, seed).where("in_test")
    last = {r["_positive"]: r["last"] for r in tested.groupBy("_positive").agg(F.max(place("_key")).alias("last")).collect()}
    groups.unpersist()

    def in_test(kind: bool) -> Column:
        if kind not in last:
            return F.lit(False)
        return place(group) <= F.struct(F.lit(last[kind]["h"]).alias("h"), F.lit(last[kind]["key"]).cast(df.schema[group].dataType).alias("key"))

    found = df.where(positive).select(F.struct(group).alias("_group")).distinct().withColumn("_positive", F.lit(True))
    if counts.get(True, 0) <= BROADCAST_GROUPS:
        found = F.broadcast(found)
    return (df.withColumn("_group", F.struct(group)).join(found, "_group", "left")
            .withColumn("in_test", F.when(F.col("_positive"), in_test(True)).otherwise(in_test(False))).drop("_group", "_positive"))
