import numpy as np

from scorewise.operators import evaluation as ev


def crowded(spark, n=4000):
    """Made-up scores that nearly all lie just below 1, with ties and missing scores."""
    rng = np.random.default_rng(5)
    scores = np.round(1 - 10 ** -rng.uniform(6, 9, n), 12)
    labels = rng.integers(0, 2, n)
    rows = [*zip(scores.tolist(), labels.tolist()), (0.0, 1), (0.5, 0), (None, 1), (scores[0].item(), 1)]
    return spark.createDataFrame(rows, "p double, y int"), np.array([r for r in rows if r[0] is not None])


def test_crowded_scores_are_cut_into_even_ranges(spark):
    df, rows = crowded(spark)
    sizes = [r["count"] for r in ev._with_range(df.where("p is not null"), "p", 100, 10_000).groupBy("_r").count().collect()]
    assert max(sizes) <= 0.03 * len(rows)


def test_exact_auc_and_curve_on_crowded_scores(spark):
    df, rows = crowded(spark)
    positive, negative = rows[rows[:, 1] == 1, 0], rows[rows[:, 1] == 0, 0]
    wins = (positive[:, None] > negative).sum() + 0.5 * (positive[:, None] == negative).sum()
    got = ev.roc_auc(df, "p", "y").first()
    assert (got.n_pos, got.n_neg) == (len(positive), len(negative))
    assert abs(got.auc - wins / len(positive) / len(negative)) < 1e-12

    curve = ev.roc_curve(df, "p", "y").toPandas()
    assert len(curve) == len(set(rows[:, 0])) + 1
    start = curve[curve.threshold.isna()]
    assert start[["fpr", "tpr"]].to_numpy().tolist() == [[0, 0]]
    rest = curve.dropna().sort_values("threshold")
    assert np.allclose(rest.tpr, [(positive >= t).mean() for t in rest.threshold])
    assert np.allclose(rest.fpr, [(negative >= t).mean() for t in rest.threshold])


def test_no_curve_without_both_classes(spark):
    df = spark.createDataFrame([(0.1, 1), (0.2, 1)], "p double, y int")
    assert ev.roc_curve(df, "p", "y").count() == 0
    assert ev.roc_auc(df, "p", "y").first().auc is None
    assert ev.roc_auc(df.limit(0), "p", "y").first().n_pos == 0
