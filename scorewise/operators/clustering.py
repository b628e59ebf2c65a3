"""Customer segments and proxy risk labels.

Transactions carry no default flag, so the risk label is a proxy: customers
are clustered on their z-scored recency, frequency and monetary values and
the segment that has been inactive longest (highest mean Recency) is labelled
high risk.

The best of several k-means starts is taken. All starts share each pass over
the customers: a task compares its rows with every start's centres at once and
returns one small sum per centre, so ten starts cost little more than one.
Each start runs until its centres stay as they are (or the iteration cap), so
every centre is the mean of its members.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewise.operators.preprocessing import ZScoreScaler

RFM = ("Recency", "Frequency", "Monetary")
Z_COLUMNS = tuple(f"{c}_z" for c in RFM)
ROWS_PER_KMEANS_PARTITION = 250_000


def zscore_rfm(customers: DataFrame) -> DataFrame:
    """Adds Recency_z, Frequency_z, Monetary_z with mean and population sd over these customers."""
    scaler = ZScoreScaler(inputCols=list(RFM), outputCols=list(Z_COLUMNS))
    return scaler.fit(customers).transform(customers)


def _squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of points (n x d) to centres (... x d)."""
    return sum((x[:, j].reshape(-1, *[1] * (centres.ndim - 1)) - centres[..., j]) ** 2 for j in range(x.shape[1]))


def _over_points(points: DataFrame, columns: list[str], of_batch, combine, seeds: tuple[int, ...] = ()) -> list[np.ndarray]:
    """combine() of the arrays that of_batch(points, random numbers) gives for batches of points, for each partition in order."""
    # Ship this module's code with the task so executors need no installed copy of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def run(batches):
        part, total = TaskContext.get().partitionId(), None
        rng = np.random.default_rng([*seeds, part])
        for batch in batches:
            if batch.num_rows:
                found = of_batch(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]), rng)
                total = found if total is None else combine(total, found)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([total.tobytes()], pa.binary())], names=["part", "found"])

    # One short row per partition.
    return [np.frombuffer(r["found"]) for r in sorted(points.select(*columns).mapInArrow(run, "part long, found binary").collect())]


def _first_centres(points: DataFrame, columns: list[str], k: int, starts: int, seed: int) -> np.ndarray:
    """k-means++ for each start: every further centre is a point drawn in proportion to its squared distance from those before it."""
    centres = np.zeros((starts, 0, len(columns)))
    nearer = lambda a, b: np.where(a[:, :1] <= b[:, :1], a, b)
    for drawn in range(k):
        def draw(x, rng, centres=centres):
            # The least of exponential waiting times falls on a point with a chance in proportion to its rate.
            waiting = rng.exponential(size=(len(x), starts))
            if centres.shape[1]:
                rate = _squares(x, centres).min(axis=2)
                waiting = np.divide(waiting, rate, out=np.full_like(waiting, np.inf), where=rate > 0)
            first = waiting.argmin(axis=0)
            return np.column_stack([waiting[first, np.arange(starts)], x[first]])

        found = np.stack([f.reshape(starts, -1) for f in _over_points(points, columns, draw, nearer, (seed, drawn))])
        chosen = found[found[:, :, 0].argmin(axis=0), np.arange(starts), 1:]
        centres = np.concatenate([centres, chosen[:, None]], axis=1)
    return centres


def best_kmeans(points: DataFrame, columns: list[str], k: int = 3, starts: int = 10, seed: int = 42, max_iter: int = 300) -> np.ndarray:
    """The centres (k x columns) of the k-means start with the lowest sum of squares, that of the largest cluster first.

    Ties go to the earlier start.
    """
    centres, cost, sizes = _first_centres(points, columns, k, starts, seed), np.full(starts, np.inf), np.zeros((starts, k))
    running = np.arange(starts)
    for _ in range(max_iter):
        now = centres[running]

        def sums(x, _, now=now):
            squares = _squares(x, now)
            nearest = (squares.argmin(axis=2) + np.arange(len(now)) * k).ravel()
            add = lambda values: np.bincount(nearest, values, minlength=len(now) * k)
            return np.stack([add(None), add(squares.min(axis=2).ravel()), *(add(np.repeat(c, len(now))) for c in x.T)]).astype(float)

        n, squares, *totals = sum(_over_points(points, columns, sums, np.add)).reshape(-1, len(running), k)
        cost[running], sizes[running] = squares.sum(axis=1), n
        # A centre without members stays where it is.
        means = np.where(n[..., None] > 0, np.stack(totals, axis=-1) / np.maximum(n, 1)[..., None], now)
        moved = (means != now).any(axis=(1, 2))
        centres[running] = means
        running = running[moved]
        if not len(running):
            break
    best = cost.argmin()
    return centres[best][np.argsort(-sizes[best], kind="stable")]


def nearest_centre(columns: list[str], centres: np.ndarray) -> Column:
    """The number of the centre nearest to a row; ties to the first."""
    squares = F.array(*[sum((F.col(c) - float(v)) * (F.col(c) - float(v)) for c, v in zip(columns, centre)) for centre in centres])
    return (F.array_position(squares, F.array_min(squares)) - 1).cast("int")


def assign_segments(customers: DataFrame, k: int = 3, starts: int = 10, seed: int = 42,
                    max_iter: int = 300) -> tuple[DataFrame, DataFrame]:
    """Customers with their z-scores and ``Cluster``; customers with NULL Recency are left out.

    Returns ``(segments, cached)``: the k-means input stays cached; write ``segments`` out, then ``cached.unpersist()``.
    """
    # Computed once: the z-scores need the values of all customers before those of any.
    base = customers.where(F.col("Recency").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    n = base.count()
    if n < k:
        base.unpersist()
        raise ValueError(f"k-means needs at least {k} customers, got {n}")
    # Every iteration is one job over the cached points: size the partitions by rows
    # so that small tables do not pay for many tiny tasks and large ones still spread out.
    parts = max(1, math.ceil(n / ROWS_PER_KMEANS_PARTITION))
    # A fixed order of rows gives the same starting points, and so the same segments, in every run.
    points = (zscore_rfm(base).repartition(parts, "CustomerId").sortWithinPartitions("CustomerId")
              .persist(StorageLevel.MEMORY_AND_DISK))
    points.count()
    base.unpersist()
    centres = best_kmeans(points, list(Z_COLUMNS), k, starts, seed, max_iter)
    return points.withColumn("Cluster", nearest_centre(list(Z_COLUMNS), centres)), points


def high_risk_cluster(segments: DataFrame) -> DataFrame:
    """One row per cluster: n_customers, mean unscaled recency and whether it is the high-risk one."""
    per = segments.groupBy("Cluster").agg(F.count(F.lit(1)).alias("n_customers"),
                                          F.avg("Recency").alias("mean_recency"))
    # The per-cluster table has k rows, so ranking it in one partition is bounded.
    w = Window.orderBy(F.desc("mean_recency"), F.asc("Cluster"))
    return per.withColumn("is_high_risk", F.row_number().over(w) == 1)


def proxy_labels(segments: DataFrame) -> DataFrame:
    """Adds Risk_Label = 1 for customers of the high-risk cluster."""
    flags = high_risk_cluster(segments).select("Cluster", F.col("is_high_risk").cast("int").alias("Risk_Label"))
    return segments.join(F.broadcast(flags), "Cluster")


def segment_summary(segments: DataFrame) -> DataFrame:
    """Per cluster: size, centroid (mean z of members) and within-cluster sum of squares."""
    cents = segments.groupBy("Cluster").agg(F.count(F.lit(1)).alias("n_customers"),
                                            *[F.avg(c).alias(f"_c_{c}") for c in Z_COLUMNS])
    sq = sum((F.col(c) - F.col(f"_c_{c}")) ** 2 for c in Z_COLUMNS)
    wcss = (segments.join(F.broadcast(cents), "Cluster")
            .groupBy("Cluster").agg(F.sum(sq).alias("wcss")))
    return cents.join(wcss, "Cluster").select(
        "Cluster", "n_customers", *[F.col(f"_c_{c}").alias(c) for c in Z_COLUMNS], "wcss")


def label_profile(labelled: DataFrame) -> DataFrame:
    """Mean recency, frequency and monetary value per risk label."""
    return labelled.groupBy("Risk_Label").agg(
        F.count(F.lit(1)).alias("n_customers"), F.avg("Recency").alias("mean_recency"),
        F.avg("Frequency").alias("mean_frequency"), F.avg("Monetary").alias("mean_monetary"))


def class_balance(labelled: DataFrame) -> DataFrame:
    """Low-risk and high-risk customer counts and their ratio."""
    return labelled.agg(F.count_if(F.col("Risk_Label") == 0).alias("n_low"),
                        F.count_if(F.col("Risk_Label") == 1).alias("n_high"),
                        F.count(F.lit(1)).alias("n_customers")).withColumn(
        "ratio", F.try_divide(F.col("n_high").cast("double"), F.col("n_low").cast("double")))
