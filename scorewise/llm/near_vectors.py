"""Links between near-duplicate embedding vectors, found through an index of pivot permutations."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from scorewise.llm.components import checkpointed, connected_components

#: Reference points, how many of the nearest describe a vector, and the vectors they are chosen from.
PIVOTS, PREFIX, SAMPLE = 256, 6, 4096
#: Vectors per block of a long inverted list, and index entries that a task holds.
BLOCK, TASK_ENTRIES = 1024, 60_000


def spread_pivots(vectors: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """Unit vectors far from each other: each is the one least similar to all chosen before it.

    Pivots of one group of near copies would be nearest in an arbitrary order, so none is taken at a
    cosine of 0.6 or more to another; random directions make up for missing ones.
    """
    rng = np.random.default_rng(1)
    chosen, nearest = [], np.full(len(vectors), -np.inf)
    while len(chosen) < pivots and nearest.min(initial=1) < 0.6:
        chosen.append(vectors[int(nearest.argmin()) if chosen else 0])
        nearest = np.maximum(nearest, vectors @ chosen[-1])
    more = rng.normal(size=(pivots - len(chosen), vectors.shape[1]))
    return np.vstack([*chosen, more / np.linalg.norm(more, axis=1, keepdims=True)])


def _unit(column, dimension: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _describe(pivots: np.ndarray):
    pairs = np.array(list(combinations(range(PREFIX), 2)))

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            nearness = _unit(batch.column("vector"), pivots.shape[1]) @ pivots.T
            prefix = np.sort(np.argpartition(-nearness, PREFIX, axis=1)[:, :PREFIX], axis=1)
            lists = prefix[:, pairs[:, 0]] * len(pivots) + prefix[:, pairs[:, 1]]
            array = lambda x: pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)), pa.array(x.reshape(-1).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("copies"), batch.column("vector"), array(prefix), array(lists)],
                                             names=["id", "copies", "vector", "prefix", "lists"])
    return run


def _labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that links (a[i], b[i]) lead to from each of n positions."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
        label = label[label]
        if (label == before).all():
            return label


def _compare(cosine: float, dimension: int, pivots: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("list", "ascending"), ("low", "ascending"), ("high", "ascending"), ("id", "ascending")])
        names = ["list", "low", "high", "block", "id", "copies"]
        lists, low, high, block, ids, copies = (table.column(c).to_numpy() for c in names)
        vectors = _unit(table.column("vector"), dimension)
        prefix = table.column("prefix").combine_chunks().flatten().to_numpy().reshape(-1, PREFIX)
        new = (np.diff(lists) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)
        bounds = np.concatenate([[0], np.flatnonzero(new) + 1, [len(ids)]])
        found = [(np.zeros(0, np.int64),) * 3]
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start < 2:
                continue
            part = vectors[start:end]
            a, b = np.nonzero(np.triu(part @ part.T >= cosine, 1))
            if low[start] != high[start]:  # each block's own pairs are compared in a unit of their own
                across = block[start:end][a] != block[start:end][b]
                a, b = a[across], b[across]
            if not len(a):
                continue
            # A pair meets in a list for any two pivots that it shares, and counts in the first one only.
            # Both hold the list's pivots, so no other shared pivot may come before the second.
            first, second = divmod(int(lists[start]), pivots)
            earlier = np.zeros((end - start, second + 1), np.float32)
            row, place = np.nonzero(prefix[start:end] <= second)
            earlier[row, prefix[start:end][row, place]] = 1
            own = np.einsum("ij,ij->i", earlier[a], earlier[b]) == 2 if len(a) < 50_000 else (earlier @ earlier.T)[a, b] == 2
            a, b = a[own], b[own]
            if not len(a):
                continue
            weight = copies[start:end]
            links = np.bincount(a, weight[b], end - start) + np.bincount(b, weight[a], end - start)
            root = _labels(end - start, a, b)
            at = np.flatnonzero(links)
            found.append((ids[start:end][at], links[at].astype(np.int64), ids[start:end][root[at]]))
        return pa.table(dict(zip(("a", "links", "b"), map(np.concatenate, zip(*found)))))
    return run


def _links(classes: DataFrame, dimension: int, cosine: float) -> DataFrame:
    """(a, links, b): for different vectors of one length, how many rows a links with in a unit of work, and another row b of its group."""
    sample = classes.orderBy("mark_a", "mark_b").limit(SAMPLE).select("vector").toArrow()
    pivots = spread_pivots(_unit(sample.column("vector"), dimension))
    kind = classes.schema["vector"].dataType.simpleString()
    described = checkpointed(classes.select("id", "copies", "vector").mapInArrow(
        _describe(pivots), f"id long, copies long, vector {kind}, prefix array<int>, lists array<int>"))
    entries = described.withColumn("list", F.explode("lists")).drop("lists")
    # At most one row for every two pivots.
    lengths = entries.groupBy("list").agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    total = lengths.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0
    units = (entries.join(F.broadcast(lengths.drop("n")), "list")
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
             .withColumn("task", F.pmod(F.xxhash64("list", "low", "high"), F.lit(total // TASK_ENTRIES + 1))).drop("blocks", "other"))
    return checkpointed(units.groupBy("task").applyInArrow(_compare(cosine, dimension, len(pivots)), "a long, links long, b long"))


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """(id, n_links, component, kept): links of cosine >= cosine between vectors, and what they connect.

    n_links counts the other rows linked with a row; component is the smallest id that links lead to
    and kept marks that row. Null, empty and zero vectors and those with null or non-finite components
    link with nothing. Vectors of different lengths aren't compared; each length has an index of its own, so a
    table should hold few lengths. The index is made for vectors of dozens of numbers: with a few only, reference
    points lie so close together that near vectors can have different ones. Ids are whole numbers.

    Equal vectors are one class. A class is described by its six nearest of 256 pivots and entered in
    an inverted list for every two of them. Classes in the same list share at least two pivots and are
    compared in double precision; long lists are compared in blocks. A pair at cosine 0.95 shares two
    pivots with a probability over 0.99. Lists return counts and a spanning forest, never all pairs.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    fine = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(fine & F.col("id").isNotNull(), F.col("vector")))
    valid = rows.where("vector is not null")
    mark = [F.xxhash64("vector").alias("mark_a"), F.xxhash64(F.lit(1), "vector").alias("mark_b")]
    classes = checkpointed(valid.groupBy(*mark).agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")))
    lengths = classes.groupBy(F.size("vector").alias("n")).count().where("count > 1").orderBy("n").collect()
    none = classes.where(F.lit(False)).select(F.col("id").alias("a"), F.col("copies").alias("links"), F.col("id").alias("b"))
    links = reduce(DataFrame.union, (_links(classes.where(F.size("vector") == r.n), r.n, cosine) for r in lengths), none)
    linked = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = connected_components(links.select("a", "b")).withColumnRenamed("node", "id")
    found = classes.select("mark_a", "mark_b", "id", "copies").join(linked, "id", "left").join(groups, "id", "left").select(
        "mark_a", "mark_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    return (rows.select("id", *[F.when(F.col("vector").isNotNull(), m).alias(n) for m, n in zip(mark, ("mark_a", "mark_b"))])
            .join(found, ["mark_a", "mark_b"], "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component")) & F.col(id_column).isNotNull()))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links at a cosine of 0.95 between all embeddings, whatever their labels."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet")).withColumnRenamed("component", "component_id")
