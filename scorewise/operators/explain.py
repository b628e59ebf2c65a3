"""Path-dependent tree SHAP for MLlib random forests, applied to whole tables.

MLlib has no SHAP.  A saved tree ensemble stores every node (split feature,
threshold, children and the training counts that reached it), so the forest
can be turned into a compact *leaf table* on the driver - its size is bounded
by ``numTrees * 2^(maxDepth + 1)`` nodes and is checked - and broadcast to a
``mapInPandas`` that explains Arrow batches of rows.

For one leaf, the path-dependent value function is a product over the
distinct features ``k`` on its path: ``o_k`` (does the row satisfy every split
on ``k``?) when ``k`` is known, and ``z_k`` (the share of training cover that
follows the path's splits on ``k``) when it is not.  The Shapley weights of
such a product game are integrals of ``t^s (1 - t)^(d - 1 - s)``, so feature
``k`` contributes ``value * (o_k - z_k)`` times the integral over 0..1 of the
product of ``(1 - t) z_j + t o_j`` over the other features.  That polynomial is
integrated exactly by a Gauss-Legendre rule with half as many points as the
path has features, whatever the depth.  The result depends on the row only
through the pattern of the ``o_k``; for shallow forests it is tabulated for
every pattern in advance, and so is the part of each leaf's pattern that a
feature decides, for every range between the forest's thresholds.  A row then
costs a few look-ups and no comparisons with leaves.  This is exact TreeSHAP (Lundberg, Erion and
Lee, "Consistent individualized feature attribution for tree ensembles",
arXiv:1802.03888) restricted to the path-dependent, no-background case.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Nodes that are read to the driver and broadcast as leaves.
MAX_NODES = 5_000_000
# Contributions are tabulated for every pattern up to this many cells of eight bytes, else computed for each row.
MAX_TABLE_CELLS = 10_000_000


class LeafTable:
    """Per leaf: feature index, interval (lo, hi] and cover share of each distinct path feature,
    plus the contributions for every pattern of satisfied features if the forest is shallow."""

    def __init__(self, feature, lo, hi, zero, value, n_features):
        self.feature = feature          # (L, D) int, -1 for padding
        self.lo = lo                    # (L, D)
        self.hi = hi                    # (L, D)
        self.zero = zero                # (L, D) cover shares
        self.value = value              # (L,) leaf output divided by the number of trees
        self.n_features = n_features
        self.depth = feature.shape[1]
        self.base_value = float(np.sum(value * np.prod(zero, axis=1)))
        self.marks = _range_marks(feature, lo, hi, n_features)  # per feature, or None
        self.table = None if self.marks is None else _pattern_table(zero, value, self.depth)  # (L * 2^D, D) or None


def leaf_contributions(satisfied: np.ndarray, zero: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Contribution of every path feature (..., L, D), given which of them a row satisfies (..., L, D)."""
    points, weights = np.polynomial.legendre.leggauss((zero.shape[1] + 1) // 2)
    total = np.zeros(np.broadcast_shapes(satisfied.shape, zero.shape))
    for t, w in zip((points + 1) / 2, weights / 2):
        factor = (1 - t) * zero + t * satisfied
        before, after = np.ones_like(factor), np.ones_like(factor)
        np.cumprod(factor[..., :-1], axis=-1, out=before[..., 1:])
        after[..., :-1] = np.cumprod(factor[..., :0:-1], axis=-1)[..., ::-1]
        total += w * before * after
    return value[:, None] * (satisfied - zero) * total


def _pattern_table(zero: np.ndarray, value: np.ndarray, d: int) -> np.ndarray | None:
    if len(zero) * 2 ** d * d > MAX_TABLE_CELLS:
        return None
    patterns = (np.arange(2 ** d)[:, None] >> np.arange(d)) & 1
    table = leaf_contributions(patterns[:, None, :].astype(float), zero, value)
    return np.ascontiguousarray(table.transpose(1, 0, 2)).reshape(-1, d)


def _range_marks(feature: np.ndarray, lo: np.ndarray, hi: np.ndarray, n_features: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Per feature: its thresholds, and for each range that ends at one (or at infinity) the bits it sets in every leaf's pattern."""
    n_leaves, d = feature.shape
    if d > 62:
        return None
    ends = [np.unique(np.concatenate([lo[on], hi[on], [np.inf, -np.inf]]))[1:] for on in (feature == f for f in range(n_features))]
    kind = np.min_scalar_type(2 ** d - 1)
    if sum(map(len, ends)) * n_leaves * kind.itemsize > 8 * MAX_TABLE_CELLS:
        return None
    bits = 1 << np.arange(d)
    return [(e[:-1], np.stack([((feature == f) & (end > lo) & (end <= hi)) @ bits for end in e]).astype(kind)) for f, e in enumerate(ends)]


def leaf_table_from_nodes(nodes: pd.DataFrame, n_features: int, n_trees: int, classification: bool) -> LeafTable:
    """Build the leaf table from a saved ensemble's node rows (columns treeID and nodeData fields)."""
    leaves = []
    for _, tree in nodes.groupby("treeID"):
        by_id = {int(r.id): r for r in tree.itertuples(index=False)}

        def cover(r):
            stats = list(r.impurityStats)
            return float(sum(stats)) if classification else float(stats[0])

        def leaf_value(r):
            stats = list(r.impurityStats)
            if classification:
                total = sum(stats)
                return stats[1] / total if total > 0 and len(stats) > 1 else 0.0
            return float(r.prediction)

        stack = [(0, {})]
        while stack:
            nid, path = stack.pop()
            r = by_id[nid]
            if r.leftChild < 0:
                leaves.append((path, leaf_value(r) / n_trees))
                continue
            f = int(r.featureIndex)
            thr = float(r.threshold)
            parent = cover(r)
            for child, is_left in ((int(r.leftChild), True), (int(r.rightChild), False)):
                lo, hi, z = path.get(f, (-np.inf, np.inf, 1.0))
                share = cover(by_id[child]) / parent if parent > 0 else 0.0
                new = dict(path)
                new[f] = (lo, min(hi, thr), z * share) if is_left else (max(lo, thr), hi, z * share)
                stack.append((child, new))
    depth = max(1, max(len(p) for p, _ in leaves))
    n = len(leaves)
    feature = np.full((n, depth), -1, dtype=np.int64)
    lo = np.full((n, depth), -np.inf)
    hi = np.full((n, depth), np.inf)
    zero = np.ones((n, depth))
    value = np.zeros(n)
    for i, (path, v) in enumerate(leaves):
        value[i] = v
        for k, (f, (a, b, z)) in enumerate(sorted(path.items())):
            feature[i, k], lo[i, k], hi[i, k], zero[i, k] = f, a, b, z
    return LeafTable(feature, lo, hi, zero, value, n_features)


def load_forest_nodes(spark: SparkSession, model_path: str) -> pd.DataFrame:
    """Node rows of a saved MLlib tree ensemble (the stage folder holding ``data``)."""
    nodes = spark.read.parquet(f"{model_path}/data").selectExpr(
        "treeID", "nodeData.id AS id", "nodeData.prediction AS prediction",
        "nodeData.impurityStats AS impurityStats", "nodeData.leftChild AS leftChild",
        "nodeData.rightChild AS rightChild", "nodeData.split.featureIndex AS featureIndex",
        "coalesce(try_element_at(nodeData.split.leftCategoriesOrThreshold, 1), 0D) AS threshold",
        "nodeData.split.numCategories AS numCategories")
    n = nodes.count()
    if n > MAX_NODES:
        raise ValueError(f"forest has {n} nodes; explaining it needs at most {MAX_NODES}")
    pdf = nodes.toPandas()
    if (pdf["numCategories"] > 0).any():
        raise ValueError("categorical splits are not supported; use continuous features")
    return pdf


def explain_matrix(leaf, x: np.ndarray, chunk_cells: int = 1_000_000) -> np.ndarray:
    """SHAP values (n_rows, n_features) of rows ``x`` (n_rows, n_features).

    ``leaf`` is a :class:`LeafTable` or its ``vars()`` dict (what is broadcast).
    """
    t = leaf if isinstance(leaf, dict) else vars(leaf)
    feature, lo, hi, table, n_features = t["feature"], t["lo"], t["hi"], t["table"], t["n_features"]
    n = x.shape[0]
    n_leaves, d = feature.shape
    out = np.zeros((n, n_features))
    pad = feature < 0
    feat = np.where(pad, 0, feature)
    onehot = np.zeros((n_leaves * d, n_features))
    flat = feature.reshape(-1)
    onehot[np.arange(n_leaves * d)[flat >= 0], flat[flat >= 0]] = 1.0
    step = max(1, chunk_cells // max(1, n_leaves * d))
    if table is not None:
        ranges = [np.searchsorted(ends, x[:, f]) for f, (ends, _) in enumerate(t["marks"])]
        padding = (pad @ (1 << np.arange(d))).astype(t["marks"][0][1].dtype)
        first = np.arange(n_leaves) * 2 ** d
    for start in range(0, n, step):
        xs = x[start:start + step]
        if table is None:
            vals = xs[:, feat]                               # (c, L, D)
            o = ((vals > lo) & (vals <= hi)) | pad           # padding always "satisfied"
            contrib = leaf_contributions(o.astype(float), t["zero"], t["value"])
        else:
            pattern = np.repeat(padding[None], len(xs), axis=0)  # (c, L)
            for place, (_, marks) in zip(ranges, t["marks"]):
                pattern += marks[place[start:start + step]]
            contrib = table.take(first + pattern, axis=0)    # (c, L, D)
        out[start:start + step] = contrib.reshape(len(xs), -1) @ onehot
    return out


def shap_frame(df: DataFrame, leaf: LeafTable, feature_cols: list[str], keep: list[str],
               out_cols: list[str]) -> DataFrame:
    """keep..., base_value, one contribution column per feature, computed on the executors."""
    spark = df.sparkSession
    # Ship this module's code with the task so executors need no installed copy of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    shared = spark.sparkContext.broadcast(dict(vars(leaf)))
    keep_fields = [f for f in df.schema.fields if f.name in keep]
    schema = T.StructType(keep_fields + [T.StructField("base_value", T.DoubleType())]
                          + [T.StructField(c, T.DoubleType()) for c in out_cols])

    def explain(batches):
        table = shared.value
        for pdf in batches:
            x = pdf[feature_cols].to_numpy(dtype=float)
            phi = explain_matrix(table, x)
            res = pdf[keep].copy()
            res["base_value"] = table["base_value"]
            for i, c in enumerate(out_cols):
                res[c] = phi[:, i]
            yield res

    return df.select(*keep, *feature_cols).mapInPandas(explain, schema)
