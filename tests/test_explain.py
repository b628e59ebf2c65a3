"""Tree SHAP of MLlib forests against brute-force Shapley values on small made-up data."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from scorewise.operators import explain


def _expected(tree, node_id, x, known):
    """Cover-weighted expectation of one tree's output given the features in ``known``."""
    r = tree[node_id]
    if r["leftChild"] < 0:
        return r["_value"]
    f = r["featureIndex"]
    left, right = tree[r["leftChild"]], tree[r["rightChild"]]
    if f in known:
        nxt = r["leftChild"] if x[f] <= r["threshold"] else r["rightChild"]
        return _expected(tree, nxt, x, known)
    return (left["_cover"] * _expected(tree, r["leftChild"], x, known)
            + right["_cover"] * _expected(tree, r["rightChild"], x, known)) / r["_cover"]


def brute_force(nodes, x, m, classification):
    trees = {}
    for rec in nodes.to_dict("records"):
        stats = list(rec["impurityStats"])
        rec["_cover"] = sum(stats) if classification else stats[0]
        rec["_value"] = (stats[1] / sum(stats)) if classification else rec["prediction"]
        trees.setdefault(rec["treeID"], {})[rec["id"]] = rec
    n_trees = len(trees)

    def v(known):
        return sum(_expected(t, 0, x, known) for t in trees.values()) / n_trees

    phi = np.zeros(m)
    for j in range(m):
        others = [k for k in range(m) if k != j]
        for size in range(m):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                phi[j] += w * (v(set(s) | {j}) - v(set(s)))
    return v(set()), phi


def _data(spark, n=300, m=3, seed=7):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        x = [rng.choice([rng.uniform(-2, 2), float(rng.randint(-2, 2))]) for _ in range(m)]
        y = 1 if x[0] + 0.5 * x[1] * x[2] + rng.gauss(0, 0.3) > 0 else 0
        rows.append((*x, y, x[0] * 2 + x[1]))
    cols = [f"f{i}" for i in range(m)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols) + ", y int, t double")
    return VectorAssembler(inputCols=cols, outputCol="features").transform(df), cols


@pytest.mark.parametrize("classification", [True, False])
def test_tree_shap_matches_brute_force(spark, tmp_path, classification):
    df, cols = _data(spark)
    if classification:
        model = RandomForestClassifier(labelCol="y", numTrees=4, maxDepth=4, seed=3).fit(df)
    else:
        model = RandomForestRegressor(labelCol="t", numTrees=3, maxDepth=4, seed=3).fit(df)
    path = str(tmp_path / "forest")
    model.write().overwrite().save(path)
    nodes = explain.load_forest_nodes(spark, path)
    leaf = explain.leaf_table_from_nodes(nodes, len(cols), model.getNumTrees, classification)
    xs = np.array([[r[c] for c in cols] for r in df.limit(25).collect()])
    phi = explain.explain_matrix(leaf, xs)
    for x, p in zip(xs, phi):
        base, expected = brute_force(nodes, x, len(cols), classification)
        assert leaf.base_value == pytest.approx(base, abs=1e-9)
        assert p == pytest.approx(expected, abs=1e-9)


def test_shap_frame_adds_up_to_prediction(spark, tmp_path):
    df, cols = _data(spark, n=400)
    model = RandomForestClassifier(labelCol="y", numTrees=10, maxDepth=5, seed=5).fit(df)
    path = str(tmp_path / "forest")
    model.write().overwrite().save(path)
    leaf = explain.leaf_table_from_nodes(explain.load_forest_nodes(spark, path), 3, 10, True)
    keyed = df.withColumn("k", F.monotonically_increasing_id())
    shap = explain.shap_frame(keyed, leaf, cols, ["k"], [f"{c}_contrib" for c in cols]).toPandas()
    probs = {r.k: float(r.probability[1]) for r in model.transform(keyed).select("k", "probability").collect()}
    total = shap["base_value"] + shap[[f"{c}_contrib" for c in cols]].sum(axis=1)
    for k, t in zip(shap["k"], total):
        assert t == pytest.approx(probs[k], abs=1e-6)


def test_deep_forest_on_many_features(spark, tmp_path, monkeypatch):
    """Without a table of patterns: each tree's contributions equal brute force over the features it uses."""
    monkeypatch.setattr(explain, "MAX_TABLE_CELLS", 0)
    rng = np.random.default_rng(4)
    xs = rng.normal(size=(70, 26))
    y = (np.sin(3 * xs).sum(axis=1) > 0).astype(int)
    cols = [f"f{i}" for i in range(26)]
    df = spark.createDataFrame([(*map(float, x), int(t)) for x, t in zip(xs, y)], ", ".join(f"{c} double" for c in cols) + ", y int")
    model = RandomForestClassifier(labelCol="y", numTrees=3, maxDepth=10, seed=2).fit(VectorAssembler(inputCols=cols, outputCol="features").transform(df))
    model.save(str(tmp_path / "forest"))
    nodes = explain.load_forest_nodes(spark, str(tmp_path / "forest"))
    leaf = explain.leaf_table_from_nodes(nodes, 26, 3, True)
    assert leaf.table is None and leaf.depth > 4
    expected = np.zeros((3, 26))
    for _, tree in nodes.groupby("treeID"):
        used = sorted(set(tree.featureIndex[tree.leftChild >= 0]))
        known = {r["id"]: r | {"_cover": sum(r["impurityStats"]), "_value": r["impurityStats"][1] / sum(r["impurityStats"])} for r in tree.to_dict("records")}
        d = len(used)
        for row, x in zip(expected, xs):
            v = [_expected(known, 0, x, {f for k, f in enumerate(used) if s >> k & 1}) for s in range(1 << d)]
            for k, f in enumerate(used):
                row[f] += sum((v[s | 1 << k] - v[s]) / (d * math.comb(d - 1, s.bit_count())) for s in range(1 << d) if not s >> k & 1) / 3
    assert explain.explain_matrix(leaf, xs[:3]) == pytest.approx(expected, abs=1e-9)


def test_tabulated_and_direct_contributions_agree(spark, tmp_path, monkeypatch):
    """Values between, on and beyond the thresholds; the table of a shallow forest needs no comparisons with its leaves."""
    df, cols = _data(spark, n=400)
    RandomForestClassifier(labelCol="y", numTrees=10, maxDepth=5, seed=5).fit(df).save(str(tmp_path / "forest"))
    nodes = explain.load_forest_nodes(spark, str(tmp_path / "forest"))
    tabulated = explain.leaf_table_from_nodes(nodes, 3, 10, True)
    thresholds = np.unique(tabulated.lo[np.isfinite(tabulated.lo)])
    xs = np.array(list(itertools.islice(itertools.product([-9.0, *thresholds[:6], 0.1, 9.0], repeat=3), 400)))
    monkeypatch.setattr(explain, "MAX_TABLE_CELLS", 0)
    direct = explain.leaf_table_from_nodes(nodes, 3, 10, True)
    assert tabulated.marks is not None and direct.marks is None
    assert explain.explain_matrix(tabulated, xs) == pytest.approx(explain.explain_matrix(direct, xs), abs=1e-9)
