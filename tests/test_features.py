from datetime import datetime

import pytest

from scorewise import schemas
from scorewise.operators import features as feat
from scorewise.plans import features as jobs


def tx_rows(spark, rows):
    """Transactions from (TransactionId, CustomerId, Amount, Value, time text, ...) tuples."""
    full = []
    for r in rows:
        tid, cust, amount, value, ts = r[:5]
        chan, cat, price, prov = (list(r[5:]) + [None, None, None, None])[:4]
        full.append((tid, "B" + tid, "A1", "S1", cust, "UGX", 256, prov or "PRV-01", "PRD-1",
                     cat, chan, amount, value, ts, price, 0))
    return spark.createDataFrame(full, schemas.TRANSACTIONS)


def test_rfm_core_fixture(spark):
    tx = tx_rows(spark, [
        ("T1", "C1", 1000.0, 1000, "2023-01-01T10:00:00Z"),
        ("T2", "C1", 500.0, 500, "2023-01-02T11:00:00Z"),
        ("T3", "C2", 200.0, 200, "2023-01-03T12:00:00Z"),
        ("T4", "C2", 300.0, 300, "2023-01-04T13:00:00Z"),
        ("T5", "C3", 5000.0, 5000, "2023-01-05T14:00:00Z"),
    ])
    got = {r.CustomerId: (r.Recency, r.Frequency, r.Monetary) for r in feat.rfm(tx).collect()}
    assert got == {"C1": (3, 2, 1500.0), "C2": (1, 2, 500.0), "C3": (0, 1, 5000.0)}


def test_rfm_anchor_and_odd_rows(spark):
    tx = tx_rows(spark, [
        ("T1", "C1", 10.0, 10, "2025-01-01T23:00:00Z"),
        # The latest time belongs to a row without a customer: it still anchors Recency.
        ("T2", None, 5.0, 5, "2025-01-02T01:00:00Z"),
        ("T3", "C2", None, None, "2025-01-02T00:30:00+03:00"),
        ("T4", "C2", float("nan"), 1, "NA"),
        ("T5", "C3", 7.0, 7, "2025-06-31T10:00:00Z"),
        ("T5", "C3", 7.0, 7, "2025-06-31T10:00:00Z"),
    ])
    got = {r.CustomerId: (r.Recency, r.Frequency, r.Monetary) for r in feat.rfm(tx).collect()}
    # C2 was last seen 21:30 UTC the day before the anchor; C3 has only impossible dates.
    assert got == {"C1": (0, 1, 10.0), "C2": (0, 2, 0.0), "C3": (None, 2, 14.0)}


def test_customer_aggregates_undefined_are_zero(spark):
    tx = tx_rows(spark, [
        ("T1", "C1", 1000.0, 1000, "2023-01-01T10:00:00Z"),
        ("T2", "C1", 500.0, 500, "2023-01-02T11:00:00Z"),
        ("T3", "C2", None, None, None),
        ("T4", None, 1.0, 1, None),
    ])
    got = {r.CustomerId: r for r in feat.customer_aggregates(tx).collect()}
    assert set(got) == {"C1", "C2"}
    c1 = got["C1"]
    assert c1.Total_Transactions == 2 and c1.Total_Amount == 1500.0
    assert c1.Amount_std == pytest.approx(353.5533906)
    c2 = got["C2"]
    assert (c2.Total_Amount, c2.Amount_std, c2.Value_mean, c2.Total_Transactions) == (0.0, 0.0, 0.0, 1)


def test_modes_break_ties_to_smallest(spark):
    tx = tx_rows(spark, [
        ("T1", "C1", 1.0, 1, None, "ChannelId_2", "tv", 4, "PRV-02"),
        ("T2", "C1", 1.0, 1, None, "ChannelId_1", "airtime", 10, "PRV-01"),
        ("T3", "C1", 1.0, 1, None, None, None, None, None),
        ("T4", "C2", 1.0, 1, None, None, None, None, None),
    ])
    got = {r.CustomerId: r for r in feat.customer_rfm_categories(tx).collect()}
    c1 = got["C1"]
    assert (c1.ChannelId, c1.ProductCategory, c1.PricingStrategy, c1.ProviderId) == \
        ("ChannelId_1", "airtime", 4, "PRV-01")
    assert got["C2"].ChannelId is None and got["C2"].Recency is None


def test_calendar_is_utc(spark):
    tx = tx_rows(spark, [("T1", "C1", 1.0, 1, "2025-06-01T01:30:00+03:00"),
                         ("T2", "C1", 1.0, 1, "junk")])
    got = {r.TransactionId: r for r in feat.calendar_features(tx).collect()}
    assert (got["T1"].TransactionHour, got["T1"].TransactionDay, got["T1"].TransactionMonth,
            got["T1"].TransactionYear) == (22, 31, 5, 2025)
    assert got["T2"].TransactionHour is None


def test_parse_times_statuses(spark):
    tx = tx_rows(spark, [("T1", "C", 1.0, 1, "2025-04-22T18:18:40.000Z"), ("T2", "C", 1.0, 1, ""),
                         ("T3", "C", 1.0, 1, "N/A"), ("T4", "C", 1.0, 1, "31/05/2025 10:15"),
                         ("T5", "C", 1.0, 1, None), ("T6", "C", 1.0, 1, "2025-04-08 07:30:12")])
    got = {r.TransactionId: (r.status, r.event_time) for r in feat.parse_times(tx).collect()}
    assert got["T1"] == ("ok", datetime(2025, 4, 22, 18, 18, 40))
    assert [got[k][0] for k in ("T2", "T3", "T4", "T5", "T6")] == \
        ["missing", "missing", "invalid", "missing", "invalid"]


@pytest.mark.parametrize("name,sql,keys", [
    ("parse_event_time", jobs.PARSE_EVENT_TIME_SQL, None),
    ("rfm", jobs.RFM_SQL, ["CustomerId"]),
    ("customer_aggregates", jobs.CUSTOMER_AGGREGATES_SQL, ["CustomerId"]),
    ("customer_rfm_categories", jobs.CUSTOMER_RFM_CATEGORIES_SQL, ["CustomerId"]),
    ("customer_profile", jobs.CUSTOMER_PROFILE_SQL, ["CustomerId"]),
    ("calendar_features", jobs.CALENDAR_FEATURES_SQL, None),
    ("customer_wide_features", jobs.CUSTOMER_WIDE_FEATURES_SQL, ["CustomerId"]),
])
def test_feature_jobs_match_sql(spark, medium_dir, compare_with_sql, name, sql, keys):
    compare_with_sql(getattr(jobs, name)(spark, medium_dir), medium_dir, sql, keys=keys)


@pytest.mark.parametrize("name,sql,keys", [
    ("parse_event_time", jobs.PARSE_EVENT_TIME_SQL, None),
    ("rfm", jobs.RFM_SQL, ["CustomerId"]),
    ("customer_aggregates", jobs.CUSTOMER_AGGREGATES_SQL, ["CustomerId"]),
    ("customer_rfm_categories", jobs.CUSTOMER_RFM_CATEGORIES_SQL, ["CustomerId"]),
    ("customer_profile", jobs.CUSTOMER_PROFILE_SQL, ["CustomerId"]),
    ("calendar_features", jobs.CALENDAR_FEATURES_SQL, None),
    ("customer_wide_features", jobs.CUSTOMER_WIDE_FEATURES_SQL, ["CustomerId"]),
])
def test_feature_jobs_on_odd_rows(spark, odd_dir, compare_with_sql, name, sql, keys):
    compare_with_sql(getattr(jobs, name)(spark, odd_dir), odd_dir, sql, keys=keys)


def test_rfm_categories_without_time_column_passes_through(spark):
    df = spark.createDataFrame([("C1", 1000.0), ("C1", 500.0)], "CustomerId string, Amount double")
    assert feat.customer_rfm_categories(df) is df


def test_rfm_as_of_a_past_instant(spark):
    tx = tx_rows(spark, [
        ("T1", "C1", 10.0, 10, "2025-01-01T10:00:00Z"),
        ("T2", "C1", 5.0, 5, "2025-01-05T10:00:00Z"),
        ("T3", "C2", 7.0, 7, "2025-01-02T10:00:00Z"),
        ("T4", "C3", 1.0, 1, None),
    ])
    got = {r.CustomerId: (r.Recency, r.Frequency, r.Monetary)
           for r in feat.rfm(tx, as_of="2025-01-03T10:00:00Z").collect()}
    assert got == {"C1": (2, 1, 10.0), "C2": (1, 1, 7.0)}


def test_totals_of_one_pass_give_both_feature_tables(spark, tmp_path):
    tx = tx_rows(spark, [
        ("T1", "C1", 10.0, 10, "2025-01-01T23:00:00Z", "ChannelId_1"),
        # The latest time belongs to a row without a customer.
        ("T2", None, 5.0, 5, "2025-01-09T01:00:00Z", "ChannelId_1"),
        ("T3", "C2", None, None, "2025-01-02T00:30:00+03:00", "ChannelId_2"),
        ("T4", "C2", float("nan"), 1, "NA", "ChannelId_1"),
    ])
    spec = [("Frequency", "TransactionId", None, "count"), ("on_1", "ChannelId", "ChannelId_1", "count_equal"), ("hour", "TransactionStartTime", None, "mean_hour")]
    feat.customer_totals(tx, spec).write.parquet(str(tmp_path / "totals"))
    totals = spark.read.parquet(str(tmp_path / "totals"))
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(feat.rfm_of_totals(totals)) == rows(feat.rfm(tx)) and len(rows(feat.rfm(tx))) == 2
    assert rows(feat.wide_features_of_totals(totals)) == rows(feat.customer_wide_features(tx, spec))
