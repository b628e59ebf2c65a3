"""Vector links against all pairs."""

import numpy as np

from scorewise.llm import near_vectors as module
from scorewise.llm.near_vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, component int"


def _brute(rows, cosine=0.95):
    ok = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    ids = list(ok)
    x = np.stack([ok[i] / np.linalg.norm(ok[i]) for i in ids])
    linked = x @ x.T >= cosine
    label = {i: i for i, _ in rows}
    for _ in ids:
        before = dict(label)
        for k, i in enumerate(ids):
            label[i] = min(label[ids[j]] for j in np.flatnonzero(linked[k]))
        if label == before:
            break
    links = {i: int(linked[k].sum()) - 1 for k, i in enumerate(ids)}
    return {i: (links.get(i, 0), label[i], label[i] == i) for i, _ in rows}


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 50)  # so that the large group is compared in blocks
    rng = np.random.default_rng(0)
    base, rows = rng.normal(size=(40, 32)), []
    for k, v in enumerate(base):
        for _ in range(150 if k == 0 else 4):
            rows.append((v + rng.normal(size=32) * 0.02).astype(np.float32).tolist())
    rows += [rows[0]] * 5 + [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] + [1.0] * 31, [float("inf")] * 32]
    rows = [(i * 31 % 5003, v) for i, v in enumerate(rows)]
    got = {r[0]: tuple(r[1:]) for r in near_vectors(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)).collect()}
    assert got == _brute(rows)


def test_recall_at_the_threshold(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 64))
    z = rng.normal(size=x.shape)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    z -= (z * x).sum(1, keepdims=True) * x
    z /= np.linalg.norm(z, axis=1, keepdims=True)
    y = 0.951 * x + (1 - 0.951**2) ** 0.5 * z
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate([x, y]).astype(np.float32))]
    linked = near_vectors(spark.createDataFrame(rows, SCHEMA)).where("n_links > 0").count()
    assert linked >= 0.97 * len(rows)


def test_each_length_is_compared_with_itself(spark):
    rng, rows = np.random.default_rng(2), []
    for size in (32, 48, 48, 64):
        v = rng.normal(size=size)
        first = len(rows)
        rows += [(first + k, (v + rng.normal(size=size) * 0.02).astype(np.float32).tolist(), 0) for k in range(3)]
    rows.append((12, [1.0] * 40, 0))
    got = {r[0]: tuple(r[1:]) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: (2, i - i % 3, i % 3 == 0) for i in range(12)} | {12: (0, 12, True)}


def test_empty_tables(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    got = near_vectors(spark.createDataFrame([(1, None, 0), (None, [1.0], 0), (7, [2.0], 0), (7, [2.0], 0)], SCHEMA)).collect()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, [(1, 0, 1, True), (None, 0, None, False), (7, 1, 7, True), (7, 1, 7, True)]))
