import random

import numpy as np
import pytest

from scorewise.operators.quantiles import exact_quantiles, order_bucket


@pytest.mark.parametrize("buffered", [0, 10**9])
def test_exact_quantiles_match_numpy(spark, buffered):
    rng = random.Random(11)
    rows = []
    for g in range(6):
        n = rng.choice([1, 2, 3, 10, 400])
        for _ in range(n):
            rows.append((g, rng.choice([0.0, -3.5, 1.0, 2.0, 1024.0, 1023.99, 5e-324, -1e300,
                                        rng.uniform(-1e7, 1e7), float(rng.randint(-5, 5))])))
    rows += [(9, None), (9, float("nan"))]
    df = spark.createDataFrame(rows, "g int, x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r.g: r for r in exact_quantiles(df, "x", probs, ["g"], buffered_group_rows=buffered).collect()}
    assert 9 not in got
    for g in range(6):
        xs = np.array([x for gg, x in rows if gg == g])
        assert got[g].n == len(xs)
        expected = np.quantile(xs, probs)
        actual = [getattr(got[g], f"q{i}") for i in range(len(probs))]
        assert np.allclose(expected, actual, rtol=1e-12, atol=0)


def test_order_bucket_never_decreases(spark):
    vals = sorted({0.0, -0.0, 1.0, 2.0, 2.0 - 1e-15, 4.0, 3.999999999, -1.0, -2.0, 1e-300, -1e-300, 1e300,
                   0.5, 0.49999999, 123456.789, -123456.789, 5e-324})
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    buckets = [r.b for r in df.select("x", order_bucket(df.x).alias("b")).orderBy("x").collect()]
    assert buckets == sorted(buckets)


def test_values_that_crowd_in_one_bucket(spark):
    # Made up for the test: 40,000 different values within a millionth of 1, and a group without a name.
    rng = random.Random(5)
    rows = [(None if i % 4 == 0 else "a", 1 + rng.random() * 1e-6) for i in range(40_000)] + [("a", 1e9), ("a", float("-inf"))]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.25, 0.5, 0.999]
    got = {r.g: r for r in exact_quantiles(df, "x", probs, ["g"], buffered_group_rows=0).collect()}
    for g in (None, "a"):
        assert [got[g][f"q{i}"] for i in range(3)] == pytest.approx(np.quantile([x for h, x in rows if h == g], probs), rel=1e-15)
    whole = exact_quantiles(df, "x", [0.5], buffered_group_rows=0).first()
    assert whole.n == len(rows) and whole.q0 == pytest.approx(np.median([x for _, x in rows]), rel=1e-15)
