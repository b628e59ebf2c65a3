"""Near-duplicate groups against a brute-force version, and the signatures' accuracy."""

import random
from itertools import combinations

import numpy as np

from scorewise.llm import near_duplicates as module
from scorewise.llm.near_duplicates import linked_sets, near_duplicate_groups, super_min_hash


def _brute(rows, shingle, percent):
    sets = {}
    for i, t in rows:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + shingle]) for k in range(max(1, len(w) - shingle + 1))} if w else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def _texts(seed=3):
    # Invented words; each family is a text with a few words changed step by step.
    rng, rows = random.Random(seed), []
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(4))
    for _ in range(12):
        w = [word() for _ in range(rng.choice([1, 2, 12, 60, 200]))]
        for _ in range(rng.choice([1, 3, 8])):
            rows.append(" ".join(w))
            w = list(w)
            for _ in range(max(1, len(w) // 40)):
                w[rng.randrange(len(w))] = word()
    rows += [None, "", " \n\t ", "Same text", "same  TEXT", "same text", "x", "X"]
    return [(i * 7 % 1009, t) for i, t in enumerate(rows)]


def test_groups_equal_brute_force(spark):
    rows = _texts()
    # The extra column has a name that the operator uses itself.
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string")
    for shingle in (2, 5):
        got = {r[0]: tuple(r[1:]) for r in near_duplicate_groups(docs, shingle=shingle).collect()}
        assert got == _brute(rows, shingle, 80)


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_SHINGLES", 300)
    rows = _texts(seed=8)
    docs = spark.createDataFrame([(i, t) for i, t in rows], "doc_id long, text string")
    assert {r[0]: tuple(r[1:]) for r in near_duplicate_groups(docs).collect()} == _brute(rows, 5, 80)


def test_empty_table_repeated_rows_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).collect() == []
    rows = near_duplicate_groups(spark.createDataFrame([(4, "a b"), (4, "a b"), (None, "a b"), (9, "A b")], schema)).collect()
    assert sorted((r.doc_id, r.component) for r in rows if r.doc_id) == [(4, 4), (4, 4), (9, 4)] and len(rows) == 4


def test_signatures_estimate_similarity_with_low_variance():
    rng = np.random.default_rng(5)
    errors = []
    for _ in range(60):
        x = rng.integers(0, 2**63, 60).astype(np.uint64)
        signatures = super_min_hash(np.concatenate([x[:45], x[15:]]), np.array([0, 45, 90]))
        errors.append((signatures[0] == signatures[1]).mean() - 0.5)
    assert abs(np.mean(errors)) < 0.01
    assert np.std(errors) < (0.25 / 353) ** 0.5  # the deviation of independent hashes


def test_chain_of_links_is_one_group():
    chain = [np.arange(k, k + 20, dtype=np.uint64) for k in range(0, 40, 2)]
    assert linked_sets(chain, 80).tolist() == [0] * 20
    assert linked_sets(chain, 83).tolist() == list(range(20))
