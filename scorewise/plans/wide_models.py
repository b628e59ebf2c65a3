"""The wide (26-feature) risk model and the loan-amount model behind credit decisions.

Both are trained on ``customer_wide_features`` of the transaction table:

* risk model: random forest classifier on all 26 features, label = the proxy
  Risk_Label of the customer;
* loan-amount model: random forest regressor on the 23 features whose names
  contain neither ``Value`` nor ``Total_Amount``, fitted on low-risk customers
  with the customer's total transacted value as the target.

Trees need no scaling, so each pipeline is an assembler and the forest.  The
forests are kept shallow enough for their explanations to be tabulated.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.operators import features as feat
from scorewise.operators.validation import amount_model_features
from scorewise.plans.store import load_pipeline, model_store, read_or_build, table_exists
from scorewise.plans.training import TOTALS, labelled_customers, training_partitions

WIDE_RISK = "wide_risk"
WIDE_AMOUNT = "wide_amount"
AMOUNT_TARGET = "Total_Value"
TREES = 50
DEPTH = 6
SEED = 42


def wide_risk_pipeline(features: list[str]) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="Risk_Label", numTrees=TREES, maxDepth=DEPTH,
                               seed=SEED, maxBins=64)])


def loan_amount_pipeline(features: list[str], target: str = AMOUNT_TARGET) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"),
        RandomForestRegressor(featuresCol="features", labelCol=target, numTrees=TREES, maxDepth=DEPTH,
                              seed=SEED, maxBins=64, predictionCol="amount_estimate")])


def wide_features(spark: SparkSession, tx: DataFrame, spec: list[tuple], store: str) -> DataFrame:
    """Wide features of all customers, stored with what their labels need, so that the transactions are read once."""
    key = hashlib.sha1(repr(spec).encode()).hexdigest()[:16]
    totals = read_or_build(spark, f"{store}/wide_totals/{key}", lambda: feat.customer_totals(tx, spec))
    read_or_build(spark, f"{store}/{TOTALS}", lambda: totals.drop("_wide"))
    return feat.wide_features_of_totals(totals)


def wide_training_table(spark: SparkSession, tx: DataFrame, spec: list[tuple], store: str) -> DataFrame:
    """Wide features of labelled customers (customers without a Recency have no label)."""
    wide = wide_features(spark, tx, spec, store)
    labels = labelled_customers(spark, tx, store).select("CustomerId", "Risk_Label")
    return wide.join(labels, "CustomerId")


def ensure_wide_models(spark: SparkSession, tx: DataFrame, spec: list[tuple]) -> str:
    """Model store holding the wide risk and loan-amount models, training them if absent."""
    store = model_store(spark, tx)
    if table_exists(spark, f"{store}/wide_saved"):
        return store
    names = [name for name, *_ in spec]
    rows = wide_training_table(spark, tx, spec, store)
    parts = training_partitions(spark, labelled_customers(spark, tx, store).count())
    # A fixed order of rows gives the same forests in every run.
    train = rows.repartition(parts, "CustomerId").sortWithinPartitions("CustomerId").persist(StorageLevel.MEMORY_AND_DISK)
    amount_train = train.where(F.col("Risk_Label") == 0)
    with ThreadPoolExecutor(max_workers=2) as pool:
        risk = pool.submit(wide_risk_pipeline(names).fit, train)
        amount = pool.submit(loan_amount_pipeline(amount_model_features(names)).fit, amount_train)
        risk_model, amount_model = risk.result(), amount.result()
    train.unpersist()
    risk_model.write().overwrite().save(f"{store}/{WIDE_RISK}")
    amount_model.write().overwrite().save(f"{store}/{WIDE_AMOUNT}")
    version = uuid.uuid4().hex
    spark.createDataFrame([(WIDE_RISK, WIDE_AMOUNT, AMOUNT_TARGET, version)],
                          "risk string, amount string, target string, version string") \
        .write.mode("overwrite").parquet(f"{store}/wide_saved")
    return store


def load_wide_models(spark: SparkSession, store: str) -> tuple[PipelineModel, PipelineModel]:
    """The saved wide risk and loan-amount pipelines (loaded once per saved version)."""
    if not table_exists(spark, f"{store}/wide_saved"):
        raise FileNotFoundError(f"no saved wide models under {store}")
    version = spark.read.parquet(f"{store}/wide_saved").first()["version"]
    return load_pipeline(f"{store}/{WIDE_RISK}", version), load_pipeline(f"{store}/{WIDE_AMOUNT}", version)


def loan_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of the fitted loan-amount model, with its target and training size."""
    from scorewise.sources.tables import read_feature_spec, read_transactions
    tx = read_transactions(spark, data_dir)
    spec = feat.feature_spec_rows(read_feature_spec(spark, data_dir))
    store = ensure_wide_models(spark, tx, spec)
    _, amount = load_wide_models(spark, store)
    forest = amount.stages[-1]
    names = amount_model_features([name for name, *_ in spec])
    imp = forest.featureImportances.toArray().tolist()
    rows = [(i + 1, n, float(v), AMOUNT_TARGET, forest.getNumTrees) for i, (n, v) in enumerate(zip(names, imp))]
    return spark.createDataFrame(rows, "position int, feature string, importance double, target string, "
                                       "n_trees int")
