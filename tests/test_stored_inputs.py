"""Jobs on tables as folders, tables that change in place, and odd request texts."""

import shutil

import pytest
from pyspark.sql import functions as F

from scorewise.functions.time import parse_event_time
from scorewise.operators import profiling
from scorewise.plans import profiling as profiles
from scorewise.plans import scoring, training


@pytest.fixture
def folder_tables(spark, odd_dir, tmp_path):
    for name in ("transactions", "scoring_requests", "decision_requests", "feature_spec"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_labels_follow_a_table_overwritten_in_place(spark, small_dir, tmp_path):
    target = tmp_path / "transactions.parquet"
    shutil.copyfile(f"{small_dir}/transactions.parquet", target)
    first = training.class_balance(spark, str(tmp_path)).collect()
    some = spark.read.parquet(f"{small_dir}/transactions.parquet").where(F.xxhash64("CustomerId") % 2 == 0).toPandas()
    some.to_parquet(target, coerce_timestamps="us")
    assert training.class_balance(spark, str(tmp_path)).collect() != first


def test_time_text_ends_with_its_offset(spark):
    frame = spark.createDataFrame([("2025-03-03T00:00:00Z\n",), ("2025-03-03T00:00:00Z",)], "t string")
    assert [r[0] is None for r in frame.select(parse_event_time("t")).collect()] == [True, False]


def test_profiles_report_stored_columns_and_every_category(spark, small_dir, tmp_path):
    table = spark.read.parquet(f"{small_dir}/transactions.parquet").withColumn("Region", F.lit(None).cast("string"))
    table.write.parquet(str(tmp_path / "transactions.parquet"))
    for job in (profiles.table_profile, profiles.missing_values):
        assert job(spark, str(tmp_path)).where("column_name = 'Region'").count() == 1
    rows = spark.createDataFrame([("a", "x"), (None, "y")], "CustomerId string, ProductCategory string")
    assert {r[0]: r[1] for r in profiling.approx_distinct_customers(rows).collect()} == {"x": 1.0, "y": 0.0, None: 1.0}


def test_scoring_needs_a_saved_model(spark, small_dir, tmp_path):
    for name in ("transactions", "scoring_requests"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    with pytest.raises(FileNotFoundError):
        scoring.score_rfm_requests(spark, str(tmp_path))
    assert scoring.train_and_score_rfm_requests(spark, str(tmp_path)).count() > 0
