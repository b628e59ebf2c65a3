"""Scoring and credit-decision request handling, checked against a plain-Python reading of the bodies."""

import json
import math
from datetime import datetime

import duckdb
import pytest
from scorewise.plans import requests as jobs



def _number(v):
    if v is None:
        return None, "missing_field"
    if isinstance(v, bool):
        return None, "not_a_number"
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str):
        try:
            x = float(v.strip())
        except ValueError:
            return None, "not_a_number"
    else:
        return None, "not_a_number"
    if math.isnan(x) or math.isinf(x):
        return None, "not_a_number"
    return x, None


def python_records(endpoint, body):
    """The records of a body, or None when the body is not a JSON object."""
    try:
        obj = json.loads(body)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict):
        return None
    if endpoint == "/predict/single":
        return [obj]
    feats = obj.get("features")
    if not isinstance(feats, list) or not all(isinstance(r, dict) for r in feats):
        return []
    return feats


def python_validate(endpoint, body):
    recs = python_records(endpoint, body)
    if recs is None:
        return 0, ["unreadable_body"]
    reasons = set()
    if not recs:
        reasons.add("no_records")
    for r in recs:
        vals = {}
        for f in ("Recency", "Frequency", "Monetary"):
            x, why = _number(r.get(f))
            vals[f] = x
            if why:
                reasons.add(why)
        if vals["Recency"] is not None and vals["Recency"] < 0:
            reasons.add("recency_negative")
        if vals["Frequency"] is not None and vals["Frequency"] < 1:
            reasons.add("frequency_below_one")
        if vals["Monetary"] is not None and vals["Monetary"] < 0:
            reasons.add("monetary_negative")
    return len(recs), sorted(reasons)


def _rows(data_dir):
    return duckdb.sql(f"SELECT request_id, endpoint, body FROM '{data_dir}/scoring_requests.parquet'").fetchall()


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_validation_matches_plain_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected = sorted((rid, n, tuple(r)) for rid, ep, body in _rows(data_dir) for n, r in [python_validate(ep, body)])
    got = sorted((r.request_id, r.n_records, tuple(r.reasons))
                 for r in jobs.validate_rfm_requests(spark, data_dir).collect())
    assert got == expected


def test_read_records_matches_plain_python(spark, medium_dir):
    expected = []
    for rid, ep, body in _rows(medium_dir):
        recs = python_records(ep, body)
        if not recs:
            expected.append((rid, None, None, None, None, False))
            continue
        for i, r in enumerate(recs):
            expected.append((rid, i, *[_number(r.get(f))[0] for f in ("Recency", "Frequency", "Monetary")], True))
    got = [(r.request_id, r.position, r.Recency, r.Frequency, r.Monetary, r.readable)
           for r in jobs.read_scoring_requests(spark, medium_dir).collect()]
    key = lambda t: (t[0], -1 if t[1] is None else t[1], str(t))
    assert sorted(got, key=key) == sorted(expected, key=key)


@pytest.mark.parametrize("name,sql,keys", [
    ("validate_customer_features", jobs.VALIDATE_CUSTOMER_FEATURES_SQL, None),
    ("align_features", jobs.ALIGN_FEATURES_SQL, None),
    ("select_model_features", jobs.SELECT_MODEL_FEATURES_SQL, None),
])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_decision_requests_match_sql(spark, request, compare_with_sql, name, sql, keys, which):
    data_dir = request.getfixturevalue(which)
    compare_with_sql(getattr(jobs, name)(spark, data_dir), data_dir, sql, keys=keys)


def test_rejected_report_matches_plain_python(spark, medium_dir):
    rows = duckdb.sql(f"SELECT request_id, received_at, client_id, endpoint, body "
                      f"FROM '{medium_dir}/scoring_requests.parquet'").fetchall()
    first = {}
    for rid, at, client, ep, body in sorted(rows, key=lambda r: (r[0], r[1], r[3], r[4])):
        first.setdefault(rid, (client, ep, body))
    totals, counts = {}, {}
    for client, ep, body in first.values():
        totals[client] = totals.get(client, 0) + 1
        for reason in python_validate(ep, body)[1]:
            counts[(client, reason)] = counts.get((client, reason), 0) + 1
    got = {(r.client_id, r.reason): (r.n_requests, r.share)
           for r in jobs.rejected_request_report(spark, medium_dir).collect()}
    assert set(got) == set(counts)
    for k, n in counts.items():
        assert got[k][0] == n and abs(got[k][1] - n / totals[k[0]]) < 1e-12
