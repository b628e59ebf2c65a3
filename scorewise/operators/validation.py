"""Credit-decision requests: field checks and the wide model's feature layout.

A request carries a customer's summary features.  Validation is a per-row
projection that keeps every row and records why a row is unusable; layout
maps the request's fields onto the model's feature order, filling the
features a request cannot carry with 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED_DOUBLES = ("Total_Amount", "Average_Amount", "Amount_min", "Amount_max", "Total_Value", "Value_mean")
REQUIRED = ("CustomerId", "Total_Transactions", *REQUIRED_DOUBLES)
OPTIONAL_STD = "Amount_std"
FEATURE_COLUMNS = ("Total_Transactions", "Total_Amount", "Average_Amount", "Amount_std", "Amount_min",
                   "Amount_max", "Total_Value", "Value_mean")

# Request field feeding each model feature; features absent here are set to 0.
REQUEST_TO_FEATURE = {
    "Total_Transactions": "Total_Transactions",
    "Total_Amount": "Total_Amount",
    "Average_Amount": "Average_Amount",
    "Amount_Std": "Amount_std",
    "Amount_min": "Amount_min",
    "Amount_max": "Amount_max",
    "Total_Value": "Total_Value",
    "Value_mean": "Value_mean",
}

# Features the loan-amount model does not see: any name containing one of these.
AMOUNT_MODEL_EXCLUDED = ("Value", "Total_Amount")


def _absent(name: str) -> Column:
    c = F.col(name)
    return c.isNull() | F.isnan(c) if name in REQUIRED_DOUBLES else c.isNull()


def validate_customer_features(requests: DataFrame) -> DataFrame:
    """request_id, CustomerId, the eight features (Amount_std NULL -> 0), valid, reasons."""
    reasons = F.array_sort(F.filter(
        F.array(*[F.when(_absent(c), F.lit(f"missing:{c}")) for c in REQUIRED]), lambda r: r.isNotNull()))
    std = F.col(OPTIONAL_STD)
    return requests.select(
        "request_id", "CustomerId", "Total_Transactions", *REQUIRED_DOUBLES[:2],
        F.coalesce(F.when(~F.isnan(std), std), F.lit(0.0)).alias(OPTIONAL_STD),
        *REQUIRED_DOUBLES[2:],
        (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons"),
    ).select("request_id", "CustomerId", *FEATURE_COLUMNS, "valid", "reasons")


def align_features(validated: DataFrame, feature_names: Sequence[str], keep: Sequence[str] = ("request_id",)
                   ) -> DataFrame:
    """Valid rows laid out in the model's feature order; features a request lacks are 0."""
    cols = []
    for name in feature_names:
        src = REQUEST_TO_FEATURE.get(name)
        cols.append((F.col(src).cast("double") if src else F.lit(0.0)).alias(name))
    return validated.where("valid").select(*keep, *cols)


def amount_model_features(feature_names: Sequence[str]) -> list[str]:
    """The loan-amount model's inputs: every feature whose name has no excluded part."""
    return [f for f in feature_names if not any(part in f for part in AMOUNT_MODEL_EXCLUDED)]


def select_model_features(aligned: DataFrame, feature_names: Sequence[str],
                          keep: Sequence[str] = ("request_id",)) -> DataFrame:
    return aligned.select(*keep, *amount_model_features(feature_names))
