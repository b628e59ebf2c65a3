"""Proxy labels, split, preprocessing, risk models and scoring: laws that must hold for any fit."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from scorewise.functions import scoring as sf
from scorewise.operators import clustering as clu
from scorewise.operators import features as feat
from scorewise.operators import split as sp
from scorewise.operators.preprocessing import MedianImputer, ModeImputer, OneHotCoder, ZScoreScaler
from scorewise.plans import scoring, training, wide_models
from scorewise.sources.tables import read_feature_spec, read_transactions


@pytest.fixture(scope="module")
def trained(spark, small_dir):
    result = training.train_risk_models(spark, small_dir).toPandas()
    return result


def test_credit_score_rules(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (0.78,), (1.0,)], "p double")
    got = df.select(sf.credit_score("p").alias("s"), sf.risk_category("p").alias("c")).collect()
    assert [r.s for r in got] == [850, 575, 421, 300]
    assert [r.c for r in got] == ["Low Risk", "Low Risk", "High Risk", "High Risk"]


def test_median_imputer_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    out = MedianImputer(inputCols=["x"], outputCols=["y"]).fit(df).transform(df)
    assert sorted(r.y for r in out.collect()) == [1.0, 2.0, 2.5, 2.5, 3.0, 10.0]


def test_scaler_mode_and_one_hot(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("b", 5.0), ("a", 5.0), ("c", 5.0), (None, 5.0)],
                               "c string, x double")
    z = ZScoreScaler(inputCols=["x"], outputCols=["z"]).fit(df).transform(df)
    assert {r.z for r in z.collect()} == {0.0}
    m = ModeImputer(inputCols=["c"], outputCols=["m"]).fit(df)
    assert m.getValues() == ["a"]
    oh = OneHotCoder(inputCols=["c"], outputCols=["o"]).fit(df)
    test = spark.createDataFrame([("zz",), ("b",), (None,)], "c string")
    assert [list(r.o) for r in oh.transform(test).collect()] == [[0, 0, 0], [0, 1, 0], [0, 0, 0]]


def test_split_quotas_and_determinism(spark):
    rows = [(f"C{i:04d}", 1 if i % 7 == 0 else 0) for i in range(1001)]
    df = spark.createDataFrame(rows, "k string, lab int")
    a = sp.stratified_split(df, "lab", "k")
    b = sp.stratified_split(df.repartition(5), "lab", "k")
    test_a = sorted(r.k for r in a.where("split = 'test'").collect())
    assert test_a == sorted(r.k for r in b.where("split = 'test'").collect())
    assert len(test_a) == math.ceil(0.2 * 1001)
    counts = {r.lab: r["count"] for r in a.where("split = 'test'").groupBy("lab").count().collect()}
    n1 = sum(1 for _, lab in rows if lab == 1)
    assert abs(counts[1] - len(test_a) * n1 / 1001) <= 1
    with pytest.raises(ValueError):
        sp.stratified_split(spark.createDataFrame([("a", 0), ("b", 0), ("c", 1)], "k string, lab int"), "lab", "k")


def test_kmeans_needs_three_customers(spark):
    df = spark.createDataFrame([("a", 1, 1, 1.0), ("b", 2, 2, 2.0)],
                               "CustomerId string, Recency long, Frequency long, Monetary double")
    with pytest.raises(ValueError):
        clu.assign_segments(df)


def test_proxy_label_laws(spark, small_dir):
    tx = read_transactions(spark, small_dir)
    lab = training.labelled_customers(spark, tx).toPandas()
    z = lab[["Recency_z", "Frequency_z", "Monetary_z"]].to_numpy()
    cents = {c: z[lab.Cluster == c].mean(axis=0) for c in sorted(lab.Cluster.unique())}
    for row, c in zip(z, lab.Cluster):
        own = np.sum((row - cents[c]) ** 2)
        assert all(own <= np.sum((row - v) ** 2) + 1e-9 for v in cents.values())
    assert lab.groupby("Cluster").Risk_Label.nunique().max() == 1
    assert lab[lab.Risk_Label == 1].Cluster.nunique() == 1
    assert lab[lab.Risk_Label == 1].Recency.mean() > lab[lab.Risk_Label == 0].Recency.mean()


def test_training_laws(trained):
    n = trained.n_customers.iloc[0]
    assert (trained.n_train + trained.n_test == n).all()
    assert (trained.n_test == math.ceil(0.2 * n)).all()
    assert trained.is_winner.sum() == 1
    assert trained.roc_auc.between(0, 1).all()
    best = trained.sort_values(["roc_auc", "model"], ascending=[False, True]).iloc[0]
    assert trained[trained.is_winner].model.iloc[0] == best.model


def test_roc_curve_area_equals_winner_auc(spark, small_dir, trained):
    curve = training.risk_model_roc_curve(spark, small_dir).toPandas()
    curve = curve.sort_values(["fpr", "tpr"])
    area = np.trapezoid(curve.tpr, curve.fpr)
    assert area == pytest.approx(trained[trained.is_winner].roc_auc.iloc[0], abs=1e-9)
    assert curve.iloc[-1][["fpr", "tpr"]].tolist() == [1.0, 1.0]


def test_logistic_coefficients_minimise_objective(spark, small_dir, trained):
    tx = read_transactions(spark, small_dir)
    prep = training.preprocess_train_test(spark, small_dir).where("split = 'train'")
    labels = training.split_customers(spark, tx).select("CustomerId", "Risk_Label")
    rows = prep.join(labels, "CustomerId").toPandas()
    x = np.c_[rows[["Recency_s", "Frequency_s", "Monetary_s"]].to_numpy(), np.ones(len(rows))]
    y = rows.Risk_Label.to_numpy()
    coef = training.logistic_regression_job(spark, small_dir).toPandas().set_index("feature").coefficient
    w = coef[["Recency", "Frequency", "Monetary", "intercept"]].to_numpy()
    p = 1 / (1 + np.exp(-x @ w))
    grad = x.T @ (p - y) + np.r_[w[:3], 0.0]
    assert np.max(np.abs(grad)) <= 1e-4 * max(1.0, np.max(np.abs(w)))


def test_scoring_laws_and_reload(spark, small_dir, trained):
    scored = scoring.score_rfm_requests(spark, small_dir).toPandas()
    assert scored.risk_probability.between(0, 1).all()
    assert ((scored.risk_probability > 0.5).astype(int) == scored.risk_label).all()
    assert (abs(scored.low_risk_probability + scored.risk_probability - 1) < 1e-12).all()
    assert not scored.duplicated(["request_id", "position"]).any()
    store = training.ensure_models(spark, read_transactions(spark, small_dir))
    model, name, _ = training.load_winner(spark, store)
    again = PipelineModel.load(f"{training.current_run(spark, store)['folder']}/{name}")
    df = spark.createDataFrame([(10.0, 5.0, 2000.0), (5.0, 20.0, 10000.0), (10.0, 5.0, 2000.0)],
                               "Recency double, Frequency double, Monetary double")
    a = [float(r.probability[1]) for r in model.transform(df).collect()]
    b = [float(r.probability[1]) for r in again.transform(df).collect()]
    assert a == b and a[0] == a[2]


def test_missing_model_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        training.load_winner(spark, str(tmp_path / "nothing"))


def test_classification_report_support(spark, small_dir, trained):
    rep = training.classification_report(spark, small_dir).toPandas()
    n_test = trained.n_test.iloc[0]
    for _, g in rep.groupby("model"):
        assert g.support.sum() == n_test and sorted(g["class"]) == [0, 1]


def test_credit_decision_laws(spark, small_dir):
    d = scoring.credit_decisions(spark, small_dir).toPandas()
    assert d.CreditScore.between(300, 850).all()
    assert ((d.RiskCategory == "High Risk") == (d.CreditScore < 575)).all()
    assert (d[d.RiskCategory == "High Risk"].OptimalLoanAmount == 0).all()
    assert not d.request_id.duplicated().any()


def test_shap_values_add_up(spark, small_dir, trained):
    shap = scoring.shap_values(spark, small_dir).toPandas()
    assert shap.base_value.nunique() == 1
    tx = read_transactions(spark, small_dir)
    store = training.ensure_models(spark, tx)
    forest = training.load_candidate(spark, store, training.FOREST)
    probs = forest.transform(training.split_customers(spark, tx, store)).select(
        "CustomerId", F.col("probability")).toPandas()
    probs["p"] = probs.probability.map(lambda v: float(v[1]))
    merged = shap.merge(probs[["CustomerId", "p"]], on="CustomerId")
    total = merged.base_value + merged.Recency_contrib + merged.Frequency_contrib + merged.Monetary_contrib
    assert np.allclose(total, merged.p, atol=1e-6)


def test_score_all_customers_laws(spark, small_dir):
    from scorewise.plans import features as feature_jobs
    scored = scoring.score_all_customers(spark, small_dir).toPandas()
    wide = feature_jobs.customer_wide_features(spark, small_dir).toPandas()
    assert sorted(scored.CustomerId) == sorted(wide.CustomerId)
    assert scored.CreditScore.between(300, 850).all()
    assert ((scored.RiskCategory == "High Risk") == (scored.RiskProbability > 0.5)).all()
    assert (scored[scored.RiskCategory == "High Risk"].OptimalLoanAmount == 0).all()
    names = [c for c in wide.columns if c not in ("CustomerId", "FraudResult_max")]
    assert scored.top_feature.isin(names).all()


def test_raw_feature_scoring_laws(spark, small_dir):
    from scorewise.plans import raw_scoring
    out = raw_scoring.score_raw_features(spark, small_dir).toPandas()
    ids = spark.read.parquet(f"{small_dir}/feature_records.parquet").select("record_id").toPandas()
    assert sorted(out.record_id) == sorted(ids.record_id)
    ok = out[out.error.isna()]
    assert ok.credit_score.between(300, 850).all()
    assert (ok.is_high_risk == (ok.credit_score < 575)).all()
    assert out[out.error.notna()].risk_probability.isna().all()


def test_raw_feature_pipeline_handles_unseen_and_missing(spark, small_dir):
    from pyspark.ml import PipelineModel

    from scorewise.plans import raw_scoring
    from scorewise import schemas
    path = raw_scoring.ensure_raw_pipeline(spark, read_transactions(spark, small_dir))
    model = PipelineModel.load(path)
    # Made-up records: nulls, an out-of-range hour and categories never seen in training.
    rows = [(1, None, None, None, None, 99, 1, 7, 2025, "Web", "loans", " 2", "PRV-99"),
            (2, None, 10.0, 3.0, 500.0, 12, 1, 7, 2025, None, None, None, None)]
    recs = spark.createDataFrame([(r[0], None, *r[2:]) for r in rows], schemas.FEATURE_RECORDS)
    out = raw_scoring.score_feature_records(model, recs).collect()
    assert all(r.error is None and 0 <= r.risk_probability <= 1 for r in out)


def test_loan_amounts_follow_what_low_risk_customers_transact(spark, small_dir):
    tx = read_transactions(spark, small_dir)
    spec = feat.feature_spec_rows(read_feature_spec(spark, small_dir))
    store = wide_models.ensure_wide_models(spark, tx, spec)
    _, amount = wide_models.load_wide_models(spark, store)
    rows = amount.transform(wide_models.wide_training_table(spark, tx, spec, store)).where("Risk_Label = 0").select(
        "Total_Value", "amount_estimate").toPandas().astype(float)
    left = ((rows.Total_Value - rows.amount_estimate) ** 2).sum() / ((rows.Total_Value - rows.Total_Value.mean()) ** 2).sum()
    assert left < 0.5 and rows.amount_estimate.between(rows.Total_Value.min(), rows.Total_Value.max()).all()
    listed = wide_models.loan_amount_model(spark, small_dir).toPandas()
    assert len(listed) == 23 and listed.importance.sum() == pytest.approx(1) and not listed.feature.str.contains("Value|Total_Amount").any()


def test_training_rows_are_shared_evenly_by_the_cores(spark):
    cores, most = spark.sparkContext.defaultParallelism, training.ROWS_PER_TRAINING_PARTITION
    assert [training.training_partitions(spark, n) for n in (0, 1000, cores * most, cores * most + 1)] == [cores, cores, cores, 2 * cores]
