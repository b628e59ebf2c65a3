import math

from hypothesis import given, settings
from hypothesis import strategies as st

from scorewise.functions import scoring as sf


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=0.0, max_value=1.0, allow_nan=False), min_size=1, max_size=40))
def test_score_rules_match_their_definition(spark, probs):
    df = spark.createDataFrame([(p,) for p in probs], "p double")
    rows = df.select("p", sf.credit_score("p").alias("s"), sf.risk_category("p").alias("c"),
                     sf.gated_loan_amount("p", "p").alias("loan")).collect()
    for r in rows:
        assert r.s == math.floor(300 + (1 - r.p) * 550)
        assert 300 <= r.s <= 850
        assert (r.c == "High Risk") == (r.p > 0.5) == (r.s < 575)
        assert r.loan == (0.0 if r.p > 0.5 else r.p)
    ordered = sorted(rows, key=lambda r: r.p)
    assert all(a.s >= b.s for a, b in zip(ordered, ordered[1:]))
