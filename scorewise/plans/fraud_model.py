"""A fraud detector for transactions, trained on their fraud flags.

Fraud is rare, so fraud rows and other rows carry the same total weight in the
fit.  An export can repeat a transaction id; all rows of an id are either
trained on or tested, so that no test row was seen in training.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.functions import time as tf
from scorewise.operators.evaluation import roc_auc
from scorewise.operators.preprocessing import ZScoreScaler, sparse_one_hot
from scorewise.operators.scoring import positive_probability
from scorewise.operators.split import grouped_split
from scorewise.plans.store import model_store
from scorewise.plans.training import training_partitions
from scorewise.sources.tables import read_transactions

NUMBERS = ["amount", "amount_missing", "value", "value_missing", "credit", "hour_sin", "hour_cos", "time_missing"]
CATEGORIES = ["CurrencyCode", "ProviderId", "ProductId", "ProductCategory", "ChannelId", "PricingStrategy"]
TEST_SHARE, SEED = 0.2, 42
REG_PARAM = 1e-4


def fraud_features(tx: DataFrame) -> DataFrame:
    """TransactionId, FraudResult, is_fraud and the model's inputs, which come from neither of them nor any other id.

    Amounts count by their logarithm; a missing or unreadable number or time is 0 and sets a flag of its own.
    """
    def size(c: str):
        x = F.col(c).cast("double")
        return F.when(F.abs(x) < float("inf"), F.log1p(F.abs(x)))

    angle = tf.utc_hour(tf.parse_event_time("TransactionStartTime")) * (math.pi / 12)
    filled = lambda x: F.coalesce(x.cast("double"), F.lit(0.0))
    missing = lambda x: x.isNull().cast("double")
    numbers = [filled(size("Amount")), missing(size("Amount")), filled(size("Value")), missing(size("Value")),
               filled(F.col("Amount") < 0), filled(F.sin(angle)), filled(F.cos(angle)), missing(angle)]
    return tx.select("TransactionId", "FraudResult", F.coalesce(F.col("FraudResult") == 1, F.lit(False)).alias("is_fraud"),
                     *[x.alias(c) for x, c in zip(numbers, NUMBERS)],
                     *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in CATEGORIES])


def fraud_preprocessing() -> Pipeline:
    scaled, coded = [f"{c}_scaled" for c in NUMBERS], [f"{c}_coded" for c in CATEGORIES]
    return Pipeline(stages=[
        ZScoreScaler(inputCols=NUMBERS, outputCols=scaled),
        *sparse_one_hot(CATEGORIES, coded),
        VectorAssembler(inputCols=scaled + coded, outputCol="features")])


def fraud_classifier() -> LogisticRegression:
    return LogisticRegression(labelCol="label", weightCol="weight", maxIter=100, regParam=REG_PARAM, standardization=False)


def train_and_score(spark: SparkSession, tx: DataFrame, folder: str) -> DataFrame:
    """Fit the detector on the training transactions and score all of them.

    Writes the fitted pipeline (model), every row's probability (scores) and the counts and the ROC-AUC on test
    rows (evaluation) to a new folder of this run under folder. A table without fraud is an error.
    """
    run_id = uuid.uuid4().hex
    rows = grouped_split(fraud_features(tx), "TransactionId", "is_fraud", TEST_SHARE, SEED)
    rows.write.parquet(f"{folder}/{run_id}/inputs")
    rows = spark.read.parquet(f"{folder}/{run_id}/inputs")
    train = rows.where(~F.col("in_test"))
    n, n_fraud = train.agg(F.count(F.lit(1)), F.count_if("is_fraud")).first()
    if not n_fraud:
        raise ValueError("no fraud among the transactions to train on")
    weight = F.when(F.col("is_fraud"), n / (2 * n_fraud)).otherwise(n / (2 * max(n - n_fraud, 1)))
    prepared = fraud_preprocessing().fit(train)
    # Every step of the optimiser is a pass over these vectors, of which it keeps a packed copy of its own.
    vectors = prepared.transform(train).select("features", F.col("is_fraud").cast("double").alias("label"), weight.alias("weight"))
    model = PipelineModel(stages=[*prepared.stages, fraud_classifier().fit(vectors.repartition(training_partitions(spark, n)))])
    model.save(f"{folder}/{run_id}/model")

    model.transform(rows).select("TransactionId", "FraudResult", "in_test", positive_probability().alias("fraud_probability")) \
        .write.parquet(f"{folder}/{run_id}/scores")
    scores = spark.read.parquet(f"{folder}/{run_id}/scores")
    tested = scores.where("in_test").withColumn("label", F.coalesce(F.col("FraudResult") == 1, F.lit(False)).cast("int"))
    roc_auc(tested, "fraud_probability", "label").select(
        F.lit(run_id).alias("run_id"), F.lit(dt.datetime.now(dt.timezone.utc)).alias("recorded_at"), F.lit(n).alias("n_train"),
        F.lit(n_fraud).alias("n_train_fraud"), F.col("n_pos").alias("n_test_fraud"), F.col("n_neg").alias("n_test_other"),
        F.col("auc").alias("roc_auc")).write.parquet(f"{folder}/{run_id}/evaluation")
    return scores


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fraud detector; every transaction with its side of the split and its probability of fraud."""
    tx = read_transactions(spark, data_dir)
    return train_and_score(spark, tx, f"{model_store(spark, tx)}/fraud")
