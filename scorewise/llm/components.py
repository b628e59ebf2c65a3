"""Connected components of a graph held in DataFrames, and checkpoints in the cluster's shared folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, functions as F


def checkpointed(df: DataFrame) -> DataFrame:
    """df written to the session's shared checkpoint folder, so later steps survive lost executors.

    The folder is the one of spark.checkpoint.dir. Only a local session without that setting gets a
    temporary folder of its own.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = context.getConf().get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local[") and context.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return df.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node of edges, whose columns are (a, b).

    Alternates two star steps until nothing changes: each node links its larger neighbours, then its
    smaller ones, to its smallest neighbour. The number of rounds grows with the logarithm of the
    longest path, no step gathers a node's neighbours in one place, and each round's edges are
    written to the checkpoint folder. Edges with a null end and loops are ignored.
    """
    def state(df):
        row = df.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        return row[0], row[1]

    now = checkpointed(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                       .where("a is not null and b is not null and u > v").distinct())
    before, after = None, state(now)
    while before != after:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (now.select(F.col("v").alias("u"), F.col("u").alias("v")).join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("v"))
        small = (large.join(least.withColumnRenamed("v", "m"), "u").where("v > m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        now = checkpointed(small.union(least.select("u", "v")).distinct())
        before, after = after, state(now)
    return (now.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(now.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct())
