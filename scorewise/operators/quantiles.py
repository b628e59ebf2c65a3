"""Exact quantiles without collecting a column into one task.

``percentile`` keeps every value of a group in one buffer, which does not
survive a column of billions of rows.  ``exact_quantiles`` is a distributed
selection instead, which narrows ranges of values until each holds one value:

1. every value gets an order-preserving bucket (octave of its magnitude and
   64 steps inside it); one aggregation counts rows per (group, bucket) and a
   window over that small histogram gives each bucket's rank range;
2. a bucket that holds a wanted rank and several different values is cut into
   4,096 equal steps between its smallest and largest value, its rows are
   counted again, and so on until only single values are left.

Every step is an ordinary aggregation with map-side combining, and no task
ranks more than one histogram, however closely the values crowd.  When every group
is small enough for one task's memory (``buffered_group_rows``), Spark's exact
``percentile`` aggregate gives the same values in fewer stages, so the first
step counts the largest group and picks the cheaper plan.  Quantile ``p`` of
``n`` sorted values is the value at 0-based position ``p * (n - 1)``,
interpolated linearly between its two neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STEPS_PER_OCTAVE = 64
_OCTAVE_OFFSET = 1100  # keeps octaves of subnormal doubles positive
_STEPS_PER_RANGE = 4096


def order_bucket(x: Column) -> Column:
    """A bigint that never decreases as ``x`` grows (0 for zero, negative below)."""
    ax = F.abs(x)
    octave = F.least(F.floor(F.log2(ax)), F.lit(1024))
    step = F.least(F.greatest(F.floor((ax / F.pow(F.lit(2.0), octave) - 1.0) * _STEPS_PER_OCTAVE),
                              F.lit(0)), F.lit(_STEPS_PER_OCTAVE - 1))
    mag = (octave + _OCTAVE_OFFSET) * _STEPS_PER_OCTAVE + step + 1
    return (F.when(x == 0, F.lit(0)).when(x > 0, mag).otherwise(-mag)).cast("bigint")


# Largest group whose values may be buffered in one task by ``percentile`` (8 bytes each).
BUFFERED_GROUP_ROWS = 2_000_000


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    by: Sequence[str] = (), prefix: str = "q",
                    buffered_group_rows: int = BUFFERED_GROUP_ROWS) -> DataFrame:
    """Per group: ``n`` (usable values) and ``<prefix><i>`` = quantile ``probs[i]``.

    NULL and NaN values are ignored; groups without usable values are absent.
    """
    g = list(by)
    x = F.col("_x")
    usable = df.select(*g, F.col(value).cast("double").alias("_x")).where(x.isNotNull() & ~F.isnan(x))
    largest = usable.groupBy(*g).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0]
    if largest is not None and largest <= buffered_group_rows:
        qs = F.percentile(x, [float(p) for p in probs])
        rows = usable.groupBy(*g).agg(F.count(F.lit(1)).alias("n"), qs.alias("_qs"))
        return rows.select(*g, "n", *[F.col("_qs")[i].alias(f"{prefix}{i}") for i in range(len(probs))])

    # Wanted ranks: floor and ceil of p * (n - 1) for every p.
    position = lambda p: F.lit(float(p)) * (F.col("_n") - 1)
    lower = [F.floor(position(p)).cast("bigint") for p in probs]
    upper = [F.least(F.ceil(position(p)).cast("bigint"), F.col("_n") - 1) for p in probs]
    inside = lambda k: (k >= F.col("_start")) & (k < F.col("_start") + F.col("_c"))

    def count_steps(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy("_g", *keys, "_step").agg(F.count(F.lit(1)).alias("_c"), F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))

    def wanted(steps: DataFrame) -> DataFrame:
        earlier = Window.partitionBy("_g", "_from").orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
        steps = steps.withColumn("_start", F.col("_from") + F.coalesce(F.sum("_c").over(earlier), F.lit(0)))
        return steps.where(reduce(or_, map(inside, lower + upper))).select("_g", "_n", "_start", "_c", "_lo", "_hi").persist()

    # A struct makes groups with NULLs equal to themselves in joins.
    rows = usable.select(F.struct(F.lit(0).alias("_"), *g).alias("_g"), "_x")
    steps = count_steps(rows.withColumn("_step", order_bucket(x)))
    ranges = wanted(steps.withColumn("_n", F.sum("_c").over(Window.partitionBy("_g"))).withColumn("_from", F.lit(0)))
    single = ranges.where("_lo = _hi")
    while not (several := ranges.where("_lo < _hi")).isEmpty():
        # At most two ranges for each quantile of a group.
        several = several.groupBy("_g").agg(F.first("_n").alias("_n"), F.collect_list(F.struct("_start", "_lo", "_hi")).alias("_ranges"))
        own = F.get(F.filter("_ranges", lambda r: x.between(r["_lo"], r["_hi"])), F.lit(0))
        low, high = F.col("_own._lo"), F.col("_own._hi")
        step = F.least(F.floor((x - low) / (high - low) * _STEPS_PER_RANGE), F.lit(_STEPS_PER_RANGE - 1))
        cut = rows.join(several, "_g").withColumn("_own", own).where("_own is not null").select(
            "_g", "_n", F.col("_own._start").alias("_from"), step.alias("_step"), "_x")
        ranges = wanted(count_steps(cut, "_n", "_from"))
        single = single.union(ranges.where("_lo = _hi"))

    at = lambda k: F.max(F.when(inside(k), F.col("_lo")))
    found = single.groupBy("_g", "_n").agg(*[at(k).alias(f"_v{i}_0") for i, k in enumerate(lower)],
                                           *[at(k).alias(f"_v{i}_1") for i, k in enumerate(upper)])
    out = [*[F.col("_g")[c].alias(c) for c in g], F.col("_n").alias("n")]
    for i, p in enumerate(probs):
        frac = position(p) - F.floor(position(p))
        v0, v1 = F.col(f"_v{i}_0"), F.col(f"_v{i}_1")
        out.append(F.when(frac == 0, v0).otherwise(v0 + frac * (v1 - v0)).alias(f"{prefix}{i}"))
    return found.select(*out)
