"""Values of the jobs that describe customer segments and fitted models, against pandas."""

import numpy as np
import pytest

from scorewise.operators import clustering
from scorewise.operators.scoring import positive_probability
from scorewise.plans import features, scoring, training
from scorewise.sources.tables import read_transactions

RFM = training.RFM
Z = [f"{c}_z" for c in RFM]


@pytest.fixture(scope="module")
def customers(spark, small_dir):
    """Labelled customers with z-scores computed here, with the population deviation."""
    table = training.build_proxy_labels(spark, small_dir).toPandas()
    values = table[RFM].astype(float)
    table[Z] = (values - values.mean()) / values.std(ddof=0)
    return table


def test_standard_scale_uses_the_population_deviation(spark, small_dir, customers):
    got = training.standard_scale(spark, small_dir).toPandas().set_index("CustomerId").sort_index()
    expected = customers.set_index("CustomerId").sort_index()
    assert list(got.index) == list(expected.index)
    assert np.allclose(got[Z], expected[Z], atol=1e-9)


def test_segments_are_described_by_their_members(spark, small_dir, customers):
    got = training.kmeans_segments(spark, small_dir).toPandas().set_index("Cluster")
    centres = customers.groupby("Cluster")[Z].mean()
    assert sorted(got.index) == [0, 1, 2]
    assert got.n_customers.to_dict() == customers.Cluster.value_counts().to_dict()
    assert np.allclose(got.loc[centres.index, Z], centres, atol=1e-9)
    squares = ((customers[Z].to_numpy()[:, None] - centres.to_numpy()[None]) ** 2).sum(2)
    own = squares[np.arange(len(customers)), customers.Cluster]
    assert (own <= squares.min(1) + 1e-9).all()
    assert np.allclose(got.wcss.sort_index(), np.bincount(customers.Cluster, own), rtol=1e-6)


def test_recency_decides_the_label(spark, small_dir, customers):
    got = training.cluster_recency(spark, small_dir).toPandas().set_index("Cluster")
    means = customers.groupby("Cluster").Recency.mean()
    assert np.allclose(got.mean_recency.sort_index(), means)
    assert got.index[got.is_high_risk].tolist() == [means.idxmax()]
    assert (customers.Risk_Label == (customers.Cluster == means.idxmax())).all()


def test_label_profile_and_class_balance(spark, small_dir, customers):
    profile = training.label_profile(spark, small_dir).toPandas().set_index("Risk_Label").sort_index()
    groups = customers.groupby("Risk_Label")
    assert profile.n_customers.tolist() == groups.size().tolist()
    assert np.allclose(profile[["mean_recency", "mean_frequency", "mean_monetary"]], groups[RFM].mean())
    low, high = groups.size()
    assert tuple(training.class_balance(spark, small_dir).first()) == (low, high, low + high, high / low)


def test_model_reports(spark, small_dir, customers):
    tx = read_transactions(spark, small_dir)
    model, _, _ = training.load_winner(spark, training.ensure_models(spark, tx))
    known = features.rfm(spark, small_dir).where("Recency is not null")
    high = model.transform(known).where(positive_probability() > 0.5).count()
    assert tuple(scoring.portfolio_risk_count(spark, small_dir).first()) == (len(customers), high, high / len(customers))

    importance = training.feature_importance(spark, small_dir).toPandas().sort_values("rank")
    assert sorted(importance.feature) == sorted(RFM) and importance["rank"].tolist() == [1, 2, 3]
    assert importance.importance.is_monotonic_decreasing and abs(importance.importance.sum() - 1) < 1e-9

    record = training.training_run_summary(spark, small_dir).toPandas()
    counts = record[(record.run_id == record.run_id.iloc[0]) & (record.kind == "count")].set_index("name").value
    positive = (customers.Risk_Label == 1).sum()
    assert counts["n_customers"] == len(customers) == counts["n_train"] + counts["n_test"]
    assert (counts["n_positive"], counts["n_negative"]) == (positive, len(customers) - positive)
    assert (counts["n_transactions"], counts["n_transaction_columns"]) == (tx.count(), len(tx.columns))


def test_customers_are_computed_once(spark):
    rows = [(f"c{i:03}", i % 7, 1 + i % 3, float(i % 5)) for i in range(100)]
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    schema = "CustomerId string, Recency long, Frequency long, Monetary double"
    segments, cached = clustering.assign_segments(spark.createDataFrame(rows, schema).mapInArrow(count, schema))
    assert {r.CustomerId for r in segments.collect()} == {r[0] for r in rows}
    cached.unpersist()
    assert computed.value == len(rows)


def test_best_start_finds_separate_groups(spark):
    rng = np.random.default_rng(3)
    groups = [rng.normal(c, 0.1, size=(n, 2)) for c, n in (((0, 0), 500), ((4, 0), 40), ((0, 9), 3))]
    points = spark.createDataFrame(np.concatenate(groups).tolist(), "x double, y double").repartition(5)
    centres = clustering.best_kmeans(points, ["x", "y"])
    assert np.allclose(centres, [g.mean(axis=0) for g in groups])
    near = points.withColumn("group", clustering.nearest_centre(["x", "y"], centres)).groupBy("group").count().collect()
    assert {r["group"]: r["count"] for r in near} == {0: 500, 1: 40, 2: 3}


def test_fewer_different_points_than_centres(spark):
    points = spark.createDataFrame([(1.0,)] * 4 + [(2.0,)] * 3, "x double")
    assert set(clustering.best_kmeans(points, ["x"], k=3).ravel()) == {1.0, 2.0}
