import pytest

from scorewise import session
from scorewise.operators.joins import join_customer_attributes


def test_workspace_prefers_explicit_setting(spark):
    spark.conf.set(session.WORKSPACE_CONF, "/shared/ws/")
    try:
        assert session.workspace(spark) == "/shared/ws"
        assert session.workspace_path(spark, "models", "x") == "/shared/ws/models/x"
    finally:
        spark.conf.unset(session.WORKSPACE_CONF)


def test_workspace_falls_back_to_checkpoint_dir(spark):
    ckpt = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert session.workspace(spark) == ckpt.rstrip("/") + "/scorewise"


def test_fingerprint_depends_on_files_and_labels(spark, small_dir, medium_dir):
    a = spark.read.parquet(f"{small_dir}/transactions.parquet")
    b = spark.read.parquet(f"{medium_dir}/transactions.parquet")
    assert session.fingerprint(a) == session.fingerprint(a)
    assert session.fingerprint(a) != session.fingerprint(b)
    assert session.fingerprint(a, "x") != session.fingerprint(a, "y")


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_customer_join_same_with_and_without_broadcast(spark, limit):
    rows = spark.createDataFrame([("C1", 1), ("C1", 2), ("C2", 3), (None, 4), ("C9", 5)], "CustomerId string, v int")
    customers = spark.createDataFrame([("C1", 10), ("C2", 20)], "CustomerId string, r int")
    got = sorted(tuple(r) for r in join_customer_attributes(rows, customers, max_broadcast_rows=limit)
                 .select("CustomerId", "v", "r").collect())
    assert got == [("C1", 1, 10), ("C1", 2, 10), ("C2", 3, 20)]
