"""Credit score, risk category and loan gate from a high-risk probability."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_FLOOR = 300
SCORE_SPAN = 550
HIGH_RISK = "High Risk"
LOW_RISK = "Low Risk"
# A probability strictly above this is high risk; exactly 0.5 is low risk.
HIGH_RISK_THRESHOLD = 0.5


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def credit_score(probability) -> Column:
    """floor(300 + (1 - p) * 550) as int: 850 for p = 0, 300 for p = 1."""
    p = _col(probability)
    return F.floor(F.lit(SCORE_FLOOR) + (F.lit(1.0) - p) * F.lit(SCORE_SPAN)).cast("int")


def is_high_risk(probability) -> Column:
    return _col(probability) > F.lit(HIGH_RISK_THRESHOLD)


def risk_category(probability) -> Column:
    return F.when(is_high_risk(probability), F.lit(HIGH_RISK)).otherwise(F.lit(LOW_RISK))


def risk_label(probability) -> Column:
    return is_high_risk(probability).cast("int")


def gated_loan_amount(probability, estimate) -> Column:
    """0 for high-risk customers, otherwise the amount model's estimate (not clamped)."""
    return F.when(is_high_risk(probability), F.lit(0.0)).otherwise(_col(estimate).cast("double"))
