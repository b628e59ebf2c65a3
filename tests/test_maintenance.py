
import duckdb
import pytest

from scorewise import schemas
from scorewise.plans import features, maintenance
from scorewise.plans.sql_common import AMOUNT_SQL, EVENT_TIME_SQL


def test_export_reads_back_what_was_written(spark, small_dir):
    first = maintenance.export_customer_features(spark, small_dir)
    assert first.columns == maintenance.EXPORT_COLUMNS
    first_rows = sorted(first.collect())
    # A rerun replaces the table; what it reads back is the same.
    again = sorted(maintenance.export_customer_features(spark, small_dir).collect())
    assert len(first_rows) == len(again) == features.rfm(spark, small_dir).count()
    assert first_rows == again


def test_upsert_equals_whole_table(spark, medium_dir):
    got = maintenance.upsert_customer_rfm(spark, medium_dir).toPandas().set_index("CustomerId").sort_index()
    path = f"{medium_dir}/transactions.parquet"
    expected = duckdb.sql(f"""
        WITH t AS (SELECT *, {EVENT_TIME_SQL} AS ts, {AMOUNT_SQL} AS usable FROM '{path}')
        SELECT CustomerId, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS Frequency,
               coalesce(sum(usable), 0) AS Monetary,
               CAST(floor((epoch_us((SELECT max(ts) FROM t)) - epoch_us(max(ts))) / 86400000000) AS BIGINT)
                 AS Recency
        FROM t WHERE CustomerId IS NOT NULL GROUP BY CustomerId""").df().set_index("CustomerId").sort_index()
    assert list(got.index) == list(expected.index)
    assert (got.Frequency.values == expected.Frequency.values).all()
    assert abs(got.Monetary.values - expected.Monetary.values).max() < 1e-6
    assert got.Recency.fillna(-1).tolist() == expected.Recency.fillna(-1).astype(int).tolist()
    # Running the job again finds every batch applied and changes nothing.
    again = maintenance.upsert_customer_rfm(spark, medium_dir).toPandas().set_index("CustomerId").sort_index()
    assert (again.Frequency.values == got.Frequency.values).all()


def test_table_merge_is_idempotent_and_resumable(spark, tmp_path):
    rows = [("T1", "B1", "C1", 10.0, "2025-01-01T00:00:00Z"), ("T2", "B1", "C1", 5.0, "2025-01-03T00:00:00Z"),
            ("T3", "B2", "C2", float("nan"), "2025-01-02T00:00:00Z"), ("T4", "B3", None, 1.0, "2025-01-09T00:00:00Z")]
    full = [(t, b, "A", "S", c, "UGX", 1, "P", "PR", "tv", "ChannelId_1", a, 1, ts, 1, 0) for t, b, c, a, ts in rows]
    df = spark.createDataFrame(full, schemas.TRANSACTIONS)
    table = maintenance.CustomerRfmTable(spark, str(tmp_path / "rfm"))
    assert table.merge(df.where("BatchId = 'B1'"))
    assert not table.merge(df.where("BatchId = 'B1'"))
    # A new process picks up from the committed version and merges what is left.
    resumed = maintenance.CustomerRfmTable(spark, str(tmp_path / "rfm"))
    assert resumed.merge(df)
    got = {r.CustomerId: (r.Frequency, r.Monetary, r.Recency) for r in resumed.current().collect()}
    assert got == {"C1": (2, 15.0, 6), "C2": (1, 0.0, 7)}


def merges(spark, table):
    return spark.read.parquet(f"{table.root}/commits").count()


def test_a_stopped_merge_does_not_count_and_a_rerun_writes_nothing(spark, tmp_path, monkeypatch):
    row = lambda t, b, c: (t, b, "A", "S", c, "UGX", 1, "P", "PR", "tv", "ChannelId_1", 1.0, 1, "2025-01-01T00:00:00Z", 1, 0)
    df = spark.createDataFrame([row("T1", "B1", "C1"), row("T2", None, "C1"), row("T3", None, "C2")], schemas.TRANSACTIONS)
    table = maintenance.CustomerRfmTable(spark, str(tmp_path / "rfm"))
    with monkeypatch.context() as patch:
        # Stops before the merge is committed.
        patch.setattr(spark, "createDataFrame", lambda rows, schema, make=spark.createDataFrame: make(rows, schema) if not rows else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(df)
    assert table.current().count() == 0
    assert table.merge(df) and not table.merge(df)
    assert merges(spark, table) == 1
    assert {r.CustomerId: r.Frequency for r in table.current().collect()} == {"C1": 2, "C2": 1}


def test_new_files_continue_the_same_table(spark, small_dir, tmp_path):
    tx = spark.read.parquet(f"{small_dir}/transactions.parquet")
    early, folder = "BatchId < 'B5' or xxhash64(BatchId) % 2 = 0", str(tmp_path / "transactions.parquet")
    tx.where(early).write.parquet(folder)
    first = maintenance.upsert_customer_rfm(spark, str(tmp_path)).agg({"Frequency": "sum"}).first()[0]
    assert first == tx.where(early).where("CustomerId is not null").count()
    tx.where(f"not coalesce({early}, false)").write.mode("append").parquet(folder)
    got = sorted(maintenance.upsert_customer_rfm(spark, str(tmp_path)).select("CustomerId", "Frequency", "Recency").collect())
    assert got == sorted(maintenance.upsert_customer_rfm(spark, small_dir).select("CustomerId", "Frequency", "Recency").collect())
