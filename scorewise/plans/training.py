"""Proxy labels and the RFM risk models: labelling, splitting, training, evaluation, persistence.

The training job (``train_risk_models``) runs as one batch job:

transactions -> RFM -> z-score -> k-means (best of 10) -> proxy label
  -> stratified 80/20 split -> median fill + z-scaling fitted on train rows
  -> logistic regression and random forest -> exact ROC-AUC on test rows
  -> winner saved with its preprocessing (loser saved too) -> run record appended

Intermediate tables (labels, split, test scores) are written under the
input's model store, which cuts their lineage and lets the other jobs reuse
them.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewise.operators import clustering as clu
from scorewise.operators import evaluation as ev
from scorewise.operators import features as feat
from scorewise.operators.preprocessing import MedianImputer, ZScoreScaler
from scorewise.operators.scoring import positive_probability
from scorewise.operators.split import stratified_split
from scorewise.plans.store import load_pipeline, model_store, read_or_build, table_exists
from scorewise.session import workspace_path
from scorewise.sources.tables import read_transactions

RFM = ["Recency", "Frequency", "Monetary"]
FILLED = [f"{c}_filled" for c in RFM]
SCALED = [f"{c}_s" for c in RFM]
LABEL = "Risk_Label"
LOGISTIC = "logistic_regression"
FOREST = "random_forest"
CANDIDATES = (LOGISTIC, FOREST)  # order breaks AUC ties: logistic regression first

TEST_SHARE = 0.2
SEED = 42
FOREST_TREES = 100
FOREST_DEPTH = 10
FOREST_BINS = 128
LOGISTIC_C = 1.0
LOGISTIC_MAX_ITER = 1000
ROWS_PER_TRAINING_PARTITION = 500_000
TOTALS = "customer_totals"  # in the model store


# ---------------------------------------------------------------------------
# Labels and split
# ---------------------------------------------------------------------------

def labelled_customers(spark: SparkSession, tx: DataFrame, store: str | None = None) -> DataFrame:
    """RFM, z-scores, Cluster and Risk_Label per customer (customers without Recency left out)."""
    store = store or model_store(spark, tx)
    path = f"{store}/labels"
    if not table_exists(spark, path):
        totals = read_or_build(spark, f"{store}/{TOTALS}", lambda: feat.customer_totals(tx))
        segments, cached = clu.assign_segments(feat.rfm_of_totals(totals))
        clu.proxy_labels(segments).write.mode("overwrite").parquet(path)
        cached.unpersist()
    return spark.read.parquet(path)


def split_customers(spark: SparkSession, tx: DataFrame, store: str | None = None) -> DataFrame:
    """Labelled customers with split = 'train' / 'test' (test share 0.2, seed 42)."""
    store = store or model_store(spark, tx)
    labelled = labelled_customers(spark, tx, store)
    return read_or_build(spark, f"{store}/split",
                         lambda: stratified_split(labelled, LABEL, "CustomerId", TEST_SHARE, SEED))


# ---------------------------------------------------------------------------
# Pipelines
# ---------------------------------------------------------------------------

def preprocessing_stages() -> list:
    return [MedianImputer(inputCols=RFM, outputCols=FILLED),
            ZScoreScaler(inputCols=FILLED, outputCols=SCALED),
            VectorAssembler(inputCols=SCALED, outputCol="features")]


def logistic_regression(n_train: int) -> LogisticRegression:
    # MLlib minimises mean log loss + regParam/2 |w|^2; regParam = 1 / (C n) gives the same
    # minimiser as C * (summed log loss) + |w|^2 / 2, with the intercept unpenalised.
    return LogisticRegression(featuresCol="features", labelCol=LABEL, maxIter=LOGISTIC_MAX_ITER,
                              regParam=1.0 / (LOGISTIC_C * n_train), elasticNetParam=0.0,
                              standardization=False, fitIntercept=True, tol=1e-12, family="binomial")


def random_forest() -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol="features", labelCol=LABEL, numTrees=FOREST_TREES,
                                  maxDepth=FOREST_DEPTH, seed=SEED, featureSubsetStrategy="1",
                                  maxBins=FOREST_BINS, impurity="gini", bootstrap=True)


def training_partitions(spark: SparkSession, rows: int) -> int:
    """Equal shares for all cores. Every step of a fit is a pass over the rows to which each partition adds statistics of the
    same size, so partitions are as few as their rows allow."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(rows / (cores * ROWS_PER_TRAINING_PARTITION)))


def _fit_candidates(train: DataFrame, n_train: int) -> dict[str, PipelineModel]:
    prepared = Pipeline(stages=preprocessing_stages()).fit(train)
    rows = prepared.transform(train).select("features", LABEL)
    with ThreadPoolExecutor(max_workers=2) as pool:
        fitted = {name: pool.submit(c.fit, rows) for name, c in ((LOGISTIC, logistic_regression(n_train)), (FOREST, random_forest()))}
        return {name: PipelineModel(stages=[*prepared.stages, f.result()]) for name, f in fitted.items()}


# ---------------------------------------------------------------------------
# Training job
# ---------------------------------------------------------------------------

RUN_RECORD_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("recorded_at", T.TimestampType()),
    T.StructField("kind", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("text", T.StringType()),
])
WINNER_SCHEMA = "model_name string, model_version string, roc_auc double, run_id string, recorded_at timestamp"


class Comparison(NamedTuple):
    """Both fitted candidates of a run, their AUCs on test customers, and the better one."""

    run_id: str
    folder: str
    models: dict[str, PipelineModel]
    aucs: dict[str, float | None]
    winner: str
    n: int
    n_train: int
    n_positive: int


def compare_candidates(spark: SparkSession, split: DataFrame, runs: str) -> Comparison:
    """Fit both candidates on the train customers of split, and save them and their test scores in a new folder under runs."""
    counts = split.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "train").alias("n_train"),
                       F.count_if(F.col(LABEL) == 1).alias("n_pos")).first()
    run_id = uuid.uuid4().hex
    folder = f"{runs}/{run_id}"
    parts = training_partitions(spark, counts["n_train"])
    train = split.where(F.col("split") == "train").repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)
    models = _fit_candidates(train, counts["n_train"])
    train.unpersist()

    test = split.where(F.col("split") == "test")
    scored = None
    for name, model in models.items():
        s = model.transform(test).select("CustomerId", LABEL, F.lit(name).alias("model"),
                                         positive_probability().alias("probability"))
        scored = s if scored is None else scored.unionByName(s)
    scored.write.parquet(f"{folder}/test_scores")
    scored = spark.read.parquet(f"{folder}/test_scores")

    aucs = {name: ev.roc_auc(scored.where(F.col("model") == name), "probability", LABEL).first()["auc"]
            for name in CANDIDATES}
    winner = max(CANDIDATES, key=lambda m: (aucs[m] if aucs[m] is not None else -1.0, -CANDIDATES.index(m)))
    for name, model in models.items():
        model.save(f"{folder}/{name}")
    return Comparison(run_id, folder, models, aucs, winner, counts["n"], counts["n_train"], counts["n_pos"])


def append_run_record(spark: SparkSession, tx: DataFrame, run: Comparison) -> None:
    """Add the parameters, counts, AUCs, winner and importances of a training run to the run records."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    n, n_pos = run.n, run.n_positive
    values = [("param", "test_share", TEST_SHARE), ("param", "seed", float(SEED)), ("param", "n_clusters", 3.0),
              ("param", "forest_trees", float(FOREST_TREES)), ("param", "forest_depth", float(FOREST_DEPTH)),
              ("param", "logistic_C", LOGISTIC_C), ("count", "n_customers", float(n)), ("count", "n_train", float(run.n_train)),
              ("count", "n_test", float(n - run.n_train)), ("count", "n_positive", float(n_pos)), ("count", "n_negative", float(n - n_pos)),
              ("count", "positives_per_negative", n_pos / (n - n_pos) if n > n_pos else None),
              ("count", "n_transactions", float(tx.count())), ("count", "n_transaction_columns", float(len(tx.columns))),
              *(("metric", f"roc_auc_{m}", run.aucs[m]) for m in CANDIDATES)]
    if run.winner == FOREST:
        importances = run.models[FOREST].stages[-1].featureImportances.toArray().tolist()
        values += [("feature_importance", f, float(v)) for f, v in zip(RFM, importances)]
    record = [(run.run_id, now, kind, name, value, None) for kind, name, value in values]
    record += [(run.run_id, now, "winner", "model", None, run.winner), (run.run_id, now, "winner", "path", None, f"{run.folder}/{run.winner}")]
    spark.createDataFrame(record, RUN_RECORD_SCHEMA).write.mode("append").parquet(workspace_path(spark, "runs"))


def train_and_save(spark: SparkSession, tx: DataFrame, store: str) -> DataFrame:
    """Fit both candidates, evaluate on test customers, save models, append the run record.

    Each run has a folder of its own, so a model that another job is reading stays as it is. The run becomes the current one by the last
    write, of one row.
    """
    run = compare_candidates(spark, split_customers(spark, tx, store), f"{store}/runs")
    append_run_record(spark, tx, run)
    version = f"{store.rsplit('/', 1)[-1]}:{run.winner}:{run.run_id}"
    spark.createDataFrame([(run.winner, version, run.aucs[run.winner], run.run_id, dt.datetime.now(dt.timezone.utc))], WINNER_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(f"{store}/winner")
    rows = [(m, run.aucs[m], m == run.winner, run.n, run.n_train, run.n - run.n_train, run.n_positive) for m in CANDIDATES]
    return spark.createDataFrame(rows, "model string, roc_auc double, is_winner boolean, n_customers bigint, "
                                       "n_train bigint, n_test bigint, n_positive bigint")


def ensure_models(spark: SparkSession, tx: DataFrame) -> str:
    """The model store for ``tx``, training the candidates first if no winner was saved."""
    store = model_store(spark, tx)
    if not table_exists(spark, f"{store}/winner"):
        train_and_save(spark, tx, store)
    return store


def current_run(spark: SparkSession, store: str) -> Row:
    """The latest saved run: model_name, model_version, roc_auc, run_id and its folder; an error if none was saved."""
    if not table_exists(spark, f"{store}/winner"):
        raise FileNotFoundError(f"no saved risk model under {store}")
    latest = spark.read.schema(WINNER_SCHEMA).parquet(f"{store}/winner").orderBy(F.desc("recorded_at"), "run_id")
    return latest.withColumn("folder", F.concat(F.lit(f"{store}/runs/"), "run_id")).first()


def load_winner(spark: SparkSession, store: str) -> tuple[PipelineModel, str, str]:
    """(model, model_name, model_version) of the saved winner; an error if none was saved."""
    run = current_run(spark, store)
    return load_pipeline(f"{run['folder']}/{run['model_name']}", run["run_id"]), run["model_name"], run["model_version"]


def load_candidate(spark: SparkSession, store: str, name: str) -> PipelineModel:
    """A saved candidate pipeline (logistic_regression or random_forest) of the latest run."""
    run = current_run(spark, store)
    return load_pipeline(f"{run['folder']}/{name}", run["run_id"])


def test_scores(spark: SparkSession, store: str) -> DataFrame:
    """Both candidates' probabilities for the test customers of the latest run."""
    return spark.read.parquet(f"{current_run(spark, store)['folder']}/test_scores")


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def train_risk_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, compare and save the RFM risk models; one row per candidate."""
    tx = read_transactions(spark, data_dir)
    return train_and_save(spark, tx, model_store(spark, tx))


def build_proxy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and proxy risk label of every customer with a Recency."""
    tx = read_transactions(spark, data_dir)
    return labelled_customers(spark, tx).select("CustomerId", *RFM, "Cluster", LABEL)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers' RFM z-scores over all customers (population sd)."""
    tx = read_transactions(spark, data_dir)
    customers = feat.rfm(tx).where(F.col("Recency").isNotNull())
    return clu.zscore_rfm(customers).select("CustomerId", *clu.Z_COLUMNS)


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, centre and within-cluster sum of squares of the three customer segments."""
    return clu.segment_summary(labelled_customers(spark, read_transactions(spark, data_dir)))


def cluster_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unscaled recency per segment and which segment is high risk."""
    return clu.high_risk_cluster(labelled_customers(spark, read_transactions(spark, data_dir)))


def label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean recency, frequency and monetary value per risk label."""
    return clu.label_profile(labelled_customers(spark, read_transactions(spark, data_dir)))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-risk and high-risk customer counts and their ratio."""
    return clu.class_balance(labelled_customers(spark, read_transactions(spark, data_dir)))


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reproducible 80/20 stratified split of labelled customers."""
    return split_customers(spark, read_transactions(spark, data_dir)).select("CustomerId", LABEL, "split")


def preprocess_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fill and z-scaling fitted on train customers, applied to all."""
    tx = read_transactions(spark, data_dir)
    store = ensure_models(spark, tx)
    model = load_candidate(spark, store, LOGISTIC)
    prep = PipelineModel(stages=model.stages[:2])
    split = split_customers(spark, tx, store)
    return prep.transform(split).select("CustomerId", "split", *SCALED)


def logistic_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the fitted logistic regression on the scaled RFM features."""
    tx = read_transactions(spark, data_dir)
    store = ensure_models(spark, tx)
    lr = load_candidate(spark, store, LOGISTIC).stages[-1]
    rows = [(f, float(c)) for f, c in zip(RFM, lr.coefficients.toArray())] + [("intercept", float(lr.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def random_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probabilities of the fitted forest for the test customers."""
    tx = read_transactions(spark, data_dir)
    store = ensure_models(spark, tx)
    scores = test_scores(spark, store).where(F.col("model") == FOREST)
    return scores.select("CustomerId", "probability", (F.col("probability") > 0.5).cast("int").alias("prediction"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked impurity importances of the fitted forest."""
    tx = read_transactions(spark, data_dir)
    store = ensure_models(spark, tx)
    forest = load_candidate(spark, store, FOREST).stages[-1]
    imp = forest.featureImportances.toArray().tolist()
    ranked = sorted(zip(RFM, imp), key=lambda t: (-t[1], t[0]))
    rows = [(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def risk_model_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of the winning model on held-out customers."""
    tx = read_transactions(spark, data_dir)
    store = ensure_models(spark, tx)
    _, winner, _ = load_winner(spark, store)
    scores = test_scores(spark, store).where(F.col("model") == winner)
    return ev.roc_curve(scores, "probability", LABEL)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class for both candidates on held-out customers."""
    tx = read_transactions(spark, data_dir)
    store = ensure_models(spark, tx)
    scores = test_scores(spark, store)
    return ev.classification_report(scores, "model", LABEL, "probability")


def training_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run records (parameters, counts, AUCs, winner, importances) of training runs on this input."""
    tx = read_transactions(spark, data_dir)
    store = ensure_models(spark, tx)
    runs = spark.read.parquet(workspace_path(spark, "runs"))
    mine = runs.where((F.col("kind") == "winner") & (F.col("name") == "path")
                      & F.col("text").startswith(store + "/")).select("run_id").distinct()
    return runs.join(mine, "run_id", "left_semi").select(*RUN_RECORD_SCHEMA.fieldNames())
