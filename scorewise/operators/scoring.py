"""Applying saved risk models to tables of records."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewise.functions import scoring as sf


def positive_probability(probability: str = "probability") -> Column:
    """The class-1 entry of an MLlib probability vector."""
    return vector_to_array(F.col(probability))[1]


def score_records(model: PipelineModel, records: DataFrame, keep: list[str], model_name: str,
                  model_version: str) -> DataFrame:
    """keep..., risk_probability, low_risk_probability, risk_label, model_name, model_version."""
    scored = model.transform(records)
    p = positive_probability()
    return scored.select(*keep, p.alias("risk_probability"), (F.lit(1.0) - p).alias("low_risk_probability"),
                         sf.risk_label(p).alias("risk_label"), F.lit(model_name).alias("model_name"),
                         F.lit(model_version).alias("model_version"))


def portfolio_risk_count(scored: DataFrame) -> DataFrame:
    """Customers scored, those scored high risk, and their share."""
    return scored.agg(F.count(F.lit(1)).alias("n_customers"),
                      F.count_if(F.col("risk_label") == 1).alias("n_high_risk")).withColumn(
        "high_risk_share", F.try_divide(F.col("n_high_risk").cast("double"), F.col("n_customers").cast("double")))
