"""Scoring raw feature records with one full preprocessing-and-model pipeline.

The pipeline is fitted on transaction rows: each row is described by its
customer's Recency, Frequency and Monetary, its own calendar parts and its
channel, category, pricing code and provider, and labelled with the
customer's proxy risk label.  Numbers get median fill and z-scaling,
categories get mode fill and one-hot coding (unseen values have a place that training leaves at zero),
and a logistic regression gives the probability.
"""

from __future__ import annotations

import math
import uuid

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.functions import scoring as sf
from scorewise.functions import time as tf
from scorewise.operators.joins import join_customer_attributes
from scorewise.operators.preprocessing import MedianImputer, ModeImputer, ZScoreScaler, sparse_one_hot
from scorewise.operators.scoring import positive_probability
from scorewise.plans.store import load_pipeline, model_store, table_exists
from scorewise.plans.training import labelled_customers
from scorewise.sources.tables import read_table, read_transactions

NUMERIC = ["Recency", "Frequency", "Monetary", "TransactionHour", "TransactionDay", "TransactionMonth",
           "TransactionYear"]
CATEGORICAL = ["ChannelId", "ProductCategory", "PricingStrategy", "ProviderId"]
RAW_PIPELINE = "raw_feature_pipeline"
REG_PARAM = 1e-3
ROWS_PER_TRAINING_PARTITION = 500_000
# The model is fitted on about so many labelled transactions at most, chosen by a hash of their ids.
MAX_TRAINING_ROWS = 20_000_000


def raw_feature_pipeline(n_train: int) -> Pipeline:
    filled = [f"{c}_f" for c in NUMERIC]
    scaled = [f"{c}_s" for c in NUMERIC]
    moded = [f"{c}_m" for c in CATEGORICAL]
    coded = [f"{c}_oh" for c in CATEGORICAL]
    return Pipeline(stages=[
        MedianImputer(inputCols=NUMERIC, outputCols=filled),
        ZScoreScaler(inputCols=filled, outputCols=scaled),
        ModeImputer(inputCols=CATEGORICAL, outputCols=moded),
        *sparse_one_hot(moded, coded),
        VectorAssembler(inputCols=scaled + coded, outputCol="features"),
        # A light L2 penalty on standardised inputs keeps L-BFGS well conditioned when the
        # proxy label is nearly separable by the customer features.
        LogisticRegression(featuresCol="features", labelCol="Risk_Label", maxIter=100, tol=1e-6,
                           regParam=REG_PARAM, elasticNetParam=0.0, standardization=True),
    ])


def _as_features(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.col(c).cast("double").alias(f"__{c}") for c in NUMERIC],
                     *[F.col(c).cast("string").alias(f"__{c}") for c in CATEGORICAL]) \
        .drop(*NUMERIC, *CATEGORICAL).withColumnsRenamed({f"__{c}": c for c in NUMERIC + CATEGORICAL})


def training_rows(spark: SparkSession, tx: DataFrame, store: str, share: float = 1.0) -> DataFrame:
    """Transaction rows, or a share of them by a hash of their ids, with their customer's RFM values and proxy label."""
    customers = labelled_customers(spark, tx, store).select("CustomerId", "Recency", "Frequency", "Monetary",
                                                            "Risk_Label")
    if share < 1:
        tx = tx.where(F.pmod(F.xxhash64("TransactionId"), F.lit(1 << 32)) < int(share * (1 << 32)))
    return _as_features(join_customer_attributes(_calendar_rows(tx), customers))


def _calendar_rows(tx: DataFrame) -> DataFrame:
    t = tf.parse_event_time("TransactionStartTime")
    return tx.where(F.col("CustomerId").isNotNull()).select(
        "CustomerId", *CATEGORICAL, tf.utc_hour(t).alias("TransactionHour"),
        tf.utc_day_of_month(t).alias("TransactionDay"), tf.utc_month(t).alias("TransactionMonth"),
        tf.utc_year(t).alias("TransactionYear"))


def ensure_raw_pipeline(spark: SparkSession, tx: DataFrame) -> str:
    store = model_store(spark, tx)
    path = f"{store}/{RAW_PIPELINE}"
    if not table_exists(spark, f"{store}/raw_pipeline_saved"):
        total = tx.count()
        share = min(1.0, MAX_TRAINING_ROWS / max(total, 1))
        # Every optimiser iteration is a pass over these rows: spread them over all cores.
        parts = max(spark.sparkContext.defaultParallelism, math.ceil(total * share / ROWS_PER_TRAINING_PARTITION))
        train = training_rows(spark, tx, store, share).repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)
        n = train.count()
        model = raw_feature_pipeline(n).fit(train)
        model.write().overwrite().save(path)
        train.unpersist()
        version = uuid.uuid4().hex
        spark.createDataFrame([(n, version)], "n_train bigint, version string") \
            .write.mode("overwrite").parquet(f"{store}/raw_pipeline_saved")
    return path


def load_raw_pipeline(spark: SparkSession, tx: DataFrame) -> PipelineModel:
    path = ensure_raw_pipeline(spark, tx)
    version = spark.read.parquet(f"{model_store(spark, tx)}/raw_pipeline_saved").first()["version"]
    return load_pipeline(path, version)


def score_feature_records(model: PipelineModel, records: DataFrame) -> DataFrame:
    """record_id, risk_probability, credit_score, is_high_risk, error (NULL when scored)."""
    scored = model.transform(_as_features(records))
    p = positive_probability()
    ok = p.isNotNull() & ~F.isnan(p)
    prob = F.when(ok, p)
    return scored.select(
        "record_id", prob.alias("risk_probability"), F.when(ok, sf.credit_score(p)).alias("credit_score"),
        F.when(ok, sf.is_high_risk(p)).alias("is_high_risk"),
        F.when(~ok, F.lit("could not score: non-finite input")).alias("error"))


def score_raw_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability, credit score and high-risk flag for every raw feature record."""
    tx = read_transactions(spark, data_dir)
    model = load_raw_pipeline(spark, tx)
    return score_feature_records(model, read_table(spark, data_dir, "feature_records"))
