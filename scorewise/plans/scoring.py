"""Scoring jobs: RFM requests, credit decisions, raw feature records and whole customer tables.

Models are loaded once per job from the model store; Spark ships them to the
executors inside the plan.  Scoring is a narrow projection over the input,
so these jobs scale with the number of requests, not with the model.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.functions import scoring as sf
from scorewise.operators import explain
from scorewise.operators import features as feat
from scorewise.operators import requests as rq
from scorewise.operators import validation as val
from scorewise.operators.scoring import portfolio_risk_count as count_high_risk
from scorewise.operators.scoring import positive_probability, score_records
from scorewise.plans import training as tr
from scorewise.plans import wide_models as wm
from scorewise.plans.store import OUTPUT_GENERATION, model_store
from scorewise.session import fingerprint, workspace_path
from scorewise.sources.tables import read_feature_spec, read_requests, read_table, read_transactions, spread_across_cores

SCORE_COLUMNS = ["request_id", "position", "risk_probability", "low_risk_probability", "risk_label",
                 "model_name", "model_version"]
DECISION_COLUMNS = ["request_id", "CustomerId", "RiskProbability", "CreditScore", "OptimalLoanAmount",
                    "RiskCategory"]


def output_dir(spark: SparkSession, job: str, *inputs: DataFrame) -> str:
    key = fingerprint(inputs[0], OUTPUT_GENERATION, *[fingerprint(d) for d in inputs[1:]])
    return workspace_path(spark, "outputs", job, key)


# ---------------------------------------------------------------------------
# RFM scoring requests
# ---------------------------------------------------------------------------

def score_valid_requests(requests: DataFrame, model: PipelineModel, name: str, version: str) -> DataFrame:
    """Scores of every record of every valid request (request rows already deduplicated)."""
    return score_records(model, rq.accepted_records(requests), ["request_id", "position"], name, version)


def score_rfm_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record of valid scoring requests (first arrival per request id) with the saved winner.

    Raises FileNotFoundError if no model was trained on the transactions yet.
    """
    tx = read_transactions(spark, data_dir)
    requests = read_requests(spark, data_dir)
    model, name, version = tr.load_winner(spark, model_store(spark, tx))
    out = output_dir(spark, "score_rfm_requests", requests, tx)
    # Deduplicated and validated once, then routed to the two sinks.
    firsts = rq.with_validation(rq.first_arrival(requests)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rq.rejected_requests(firsts).write.mode("overwrite").parquet(f"{out}/rejected")
        score_valid_requests(firsts, model, name, version).write.mode("overwrite").parquet(f"{out}/scored")
    finally:
        firsts.unpersist()
    return spark.read.parquet(f"{out}/scored").select(*SCORE_COLUMNS)


def train_and_score_rfm_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the risk models if none are saved for these transactions, then score the requests with the winner."""
    tr.ensure_models(spark, read_transactions(spark, data_dir))
    return score_rfm_requests(spark, data_dir)


def portfolio_risk_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers the saved winner scores as high risk."""
    tx = read_transactions(spark, data_dir)
    model, name, version = tr.load_winner(spark, tr.ensure_models(spark, tx))
    customers = feat.rfm(tx).where(F.col("Recency").isNotNull()).select(
        "CustomerId", *[F.col(c).cast("double").alias(c) for c in tr.RFM])
    return count_high_risk(score_records(model, customers, ["CustomerId"], name, version))


# ---------------------------------------------------------------------------
# Explanations of the RFM forest
# ---------------------------------------------------------------------------

def forest_stage_path(folder: str, pipeline_name: str, model: PipelineModel) -> str:
    index = len(model.stages) - 1
    return f"{folder}/{pipeline_name}/stages/{index}_{model.stages[-1].uid}"


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base value and per-feature tree SHAP contributions of the forest's high-risk probability."""
    tx = read_transactions(spark, data_dir)
    store = tr.ensure_models(spark, tx)
    model = tr.load_candidate(spark, store, tr.FOREST)
    nodes = explain.load_forest_nodes(spark, forest_stage_path(tr.current_run(spark, store)["folder"], tr.FOREST, model))
    forest = model.stages[-1]
    leaf = explain.leaf_table_from_nodes(nodes, len(tr.RFM), forest.getNumTrees, classification=True)
    prep = PipelineModel(stages=model.stages[:2])
    customers = prep.transform(tr.split_customers(spark, tx, store))
    return explain.shap_frame(customers, leaf, tr.SCALED, ["CustomerId"], [f"{c}_contrib" for c in tr.RFM])


# ---------------------------------------------------------------------------
# Credit decisions (wide model)
# ---------------------------------------------------------------------------

def _spec(spark: SparkSession, data_dir: str) -> list[tuple]:
    return feat.feature_spec_rows(read_feature_spec(spark, data_dir))


def decide(features: DataFrame, risk: PipelineModel, amount: PipelineModel, keep: list[str]) -> DataFrame:
    """keep..., RiskProbability, CreditScore, OptimalLoanAmount, RiskCategory for aligned feature rows."""
    scored = risk.transform(features).withColumn("RiskProbability", positive_probability()) \
        .drop("features", "rawPrediction", "probability", "prediction")
    scored = amount.transform(scored)
    p = F.col("RiskProbability")
    return scored.select(*keep, p.alias("RiskProbability"), sf.credit_score(p).alias("CreditScore"),
                         sf.gated_loan_amount(p, "amount_estimate").alias("OptimalLoanAmount"),
                         sf.risk_category(p).alias("RiskCategory"))


def decide_requests(requests: DataFrame, names: list[str], risk: PipelineModel, amount: PipelineModel
                    ) -> tuple[DataFrame, DataFrame]:
    """(decisions, invalid requests) for deduplicated decision requests."""
    validated = val.validate_customer_features(requests)
    aligned = val.align_features(validated, names, keep=["request_id", "CustomerId"])
    invalid = validated.where(~F.col("valid"))
    return decide(aligned, risk, amount, ["request_id", "CustomerId"]), invalid


def credit_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk probability, credit score, category and loan amount for each valid decision request."""
    tx = read_transactions(spark, data_dir)
    spec = _spec(spark, data_dir)
    risk, amount = wm.load_wide_models(spark, wm.ensure_wide_models(spark, tx, spec))
    requests = read_table(spark, data_dir, "decision_requests")
    firsts = rq.first_arrival(requests)
    decisions, invalid = decide_requests(firsts, [n for n, *_ in spec], risk, amount)
    out = output_dir(spark, "credit_decisions", requests, tx)
    invalid.write.mode("overwrite").parquet(f"{out}/invalid")
    decisions.write.mode("overwrite").parquet(f"{out}/decisions")
    return spark.read.parquet(f"{out}/decisions").select(*DECISION_COLUMNS)


def score_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's decision from transactions, with the feature that explains most of the score."""
    tx = read_transactions(spark, data_dir)
    spec = _spec(spark, data_dir)
    names = [n for n, *_ in spec]
    store = wm.ensure_wide_models(spark, tx, spec)
    risk, amount = wm.load_wide_models(spark, store)
    wide = spread_across_cores(wm.wide_features(spark, tx, spec, store))
    decided = decide(wide, risk, amount, ["CustomerId", *names])

    nodes = explain.load_forest_nodes(spark, forest_stage_path(store, wm.WIDE_RISK, risk))
    leaf = explain.leaf_table_from_nodes(nodes, len(names), risk.stages[-1].getNumTrees, classification=True)
    contrib = [f"_c{i}" for i in range(len(names))]
    explained = explain.shap_frame(decided, leaf, names,
                                   ["CustomerId", "RiskProbability", "CreditScore", "OptimalLoanAmount",
                                    "RiskCategory"], contrib)
    # Largest absolute contribution; ties go to the earliest feature in model order.
    best = F.array_max(F.array(*[F.struct(F.abs(F.col(c)).alias("a"), F.lit(-i).alias("o"),
                                          F.lit(names[i]).alias("f"), F.col(c).alias("v"))
                                 for i, c in enumerate(contrib)]))
    result = explained.select("CustomerId", "RiskProbability", "CreditScore", "RiskCategory", "OptimalLoanAmount",
                              best["f"].alias("top_feature"), best["v"].alias("top_contribution"))
    out = output_dir(spark, "score_all_customers", tx)
    result.write.mode("overwrite").parquet(f"{out}/scored_customers")
    return spark.read.parquet(f"{out}/scored_customers")
