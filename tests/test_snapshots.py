"""Snapshots of several instants against one computation per instant."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scorewise.operators.features import rfm
from scorewise.operators.snapshots import month_ends, monthly_totals, rfm_snapshots
from scorewise.sources.tables import read_transactions

UTC = dt.timezone.utc


def _values(rows):
    return {r.CustomerId: (r.Recency, r.Frequency, pytest.approx(r.Monetary)) for r in rows}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_equals_one_computation_per_instant(spark, request, folder):
    tx = read_transactions(spark, request.getfixturevalue(folder))
    instants = month_ends(tx)
    assert len(instants) == 4
    instants.insert(1, instants[0] + dt.timedelta(days=3, microseconds=1))
    rows = rfm_snapshots(tx, instants[::-1]).withColumn("t", F.unix_micros("as_of")).collect()
    for instant in instants:
        micros = round(instant.timestamp() * 1_000_000)
        assert _values(r for r in rows if r.t == micros) == _values(rfm(tx, instant).collect())
    whole = {r.CustomerId: r.Recency for r in rfm(tx).where("Recency is not null").collect()}
    assert {r.CustomerId: r.Recency for r in rows if r.t == micros} == whole


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_monthly_totals_stand_for_their_transactions(spark, request, folder):
    tx = read_transactions(spark, request.getfixturevalue(folder))
    totals, instants = monthly_totals(tx).persist(), month_ends(tx)
    assert month_ends(totals) == instants
    for chosen in (instants, instants[1:3]):
        values = lambda rows: {(r.as_of, r.CustomerId): (r.Recency, r.Frequency, pytest.approx(r.Monetary)) for r in rows.collect()}
        assert values(rfm_snapshots(totals, chosen)) == values(rfm_snapshots(tx, chosen))
    with pytest.raises(ValueError):
        rfm_snapshots(totals, [instants[0] - dt.timedelta(days=3)])


def test_instants_are_inclusive_and_later_rows_change_nothing(spark):
    at = lambda day, hour=0: f"2025-03-{day:02}T{hour:02}:00:00Z"
    rows = [("a", 1.0, at(1)), ("a", 2.0, at(3)), ("a", float("nan"), at(5)), ("b", None, at(4, 12)), ("b", 5.0, "junk"), (None, 9.0, at(9))]
    tx = spark.createDataFrame(rows, "CustomerId string, Amount double, TransactionStartTime string")
    instants = [dt.datetime(2025, 3, 3, tzinfo=UTC), dt.datetime(2025, 3, 5, tzinfo=UTC)]
    got = sorted((r.CustomerId, r.Recency, r.Frequency, r.Monetary) for r in rfm_snapshots(tx, instants).collect())
    assert got == [("a", 0, 2, 3.0), ("a", 0, 3, 3.0), ("b", 0, 1, 0.0)]
    assert month_ends(tx) == [dt.datetime(2025, 3, 9, tzinfo=UTC)]
    assert rfm_snapshots(tx, instants[:1]).count() == 1 and rfm_snapshots(tx, []).count() == 0
    with pytest.raises(ValueError):
        rfm_snapshots(tx, [dt.datetime(2025, 3, 3)])
