"""The fraud detector and what it is made of: a split by groups and sparse categories."""

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from scorewise.operators.preprocessing import OneHotCoder, sparse_one_hot
from scorewise.operators.split import grouped_split
from scorewise.plans.fraud_model import train_and_score
from scorewise.schemas import TRANSACTIONS
from scorewise.sources.tables import read_transactions


def test_groups_stay_on_one_side(spark):
    rows = [(None if i % 101 == 0 else f"g{i % 101}", i % 101 < 12 and i > 200) for i in range(505)]
    df = spark.createDataFrame(rows, "g string, bad boolean")
    got = grouped_split(df, "g", "bad").groupBy("g").agg(F.count_distinct("in_test").alias("sides"), F.max("in_test").alias("test"),
                                                        F.max("bad").alias("bad"), F.count("*").alias("n")).collect()
    again = grouped_split(df.repartition(7), "g", "bad").where("in_test").select("g").distinct().collect()
    assert len(got) == 101 and all(r.sides == 1 and r.n == 5 for r in got)
    assert {r.g for r in got if r.test} == {r.g for r in again}
    for bad in (True, False):
        groups = [r.test for r in got if r.bad == bad]
        assert math.floor(len(groups) / 5) <= sum(groups) <= math.ceil(len(groups) / 5)


def test_only_groups_with_a_positive_row_are_joined(spark, capsys):
    df = spark.range(1000).select(F.col("id").cast("string").alias("g"), (F.col("id") % 50 == 0).alias("bad"))
    split = grouped_split(df, "g", "bad")
    split.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    assert {(r.bad, r.n) for r in split.where("in_test").groupBy("bad").agg(F.count("*").alias("n")).collect()} == {(True, 4), (False, 196)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_transaction_is_scored(spark, request, tmp_path, folder):
    tx = read_transactions(spark, request.getfixturevalue(folder))
    scores = train_and_score(spark, tx, str(tmp_path))
    assert scores.columns == ["TransactionId", "FraudResult", "in_test", "fraud_probability"]
    assert scores.count() == tx.count() and scores.where("fraud_probability between 0 and 1").count() == tx.count()
    assert scores.select("TransactionId", "FraudResult").exceptAll(tx.select("TransactionId", "FraudResult")).isEmpty()
    run, = tmp_path.iterdir()
    assert PipelineModel.load(f"{run}/model").stages and spark.read.parquet(f"{run}/evaluation").count() == 1


def _transactions(spark, rows):
    names = TRANSACTIONS.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], TRANSACTIONS)


def test_rare_fraud_is_learnt(spark, tmp_path):
    # Made up for the test: one transaction in fifty is fraud, and most of those are large ones on one channel.
    rows = [{"TransactionId": f"T{i}", "CustomerId": f"C{i % 9}", "ChannelId": "web" if i % 50 == 0 or i % 7 == 0 else None,
             "Amount": 9e5 + i if i % 50 == 0 else float(i % 900), "Value": i % 900, "FraudResult": int(i % 50 == 0)} for i in range(2000)]
    rows += [rows[1] | {"TransactionId": "copy", "CustomerId": None, "FraudResult": None}]
    scores = train_and_score(spark, _transactions(spark, rows), str(tmp_path)).collect()
    p = {r.TransactionId: r.fraud_probability for r in scores}
    assert p["copy"] == p["T1"]
    assert min(v for k, v in p.items() if k != "copy" and int(k[1:]) % 50 == 0) > 0.5 > max(p[f"T{i}"] for i in range(2000) if i % 50)
    run, = tmp_path.iterdir()
    assert spark.read.parquet(f"{run}/evaluation").first().roc_auc == 1


def test_no_fraud_is_an_error(spark, tmp_path):
    with pytest.raises(ValueError, match="no fraud"):
        train_and_score(spark, _transactions(spark, [{"TransactionId": "a", "FraudResult": 0}]), str(tmp_path))


def test_a_hundred_thousand_categories(spark):
    df = spark.range(100_000).select(F.format_string("c%06d", "id").alias("c"))
    model = Pipeline(stages=sparse_one_hot(["c"], ["v"])).fit(df)
    new = spark.createDataFrame([("c000000",), ("c099999",), ("unseen",), (None,)], "c string")
    got = [r.v for r in model.transform(new).collect()]
    assert [(v.size, list(v.indices)) for v in got] == [(100_001, [k]) for k in (0, 99_999, 100_000, 100_000)]
    arrays = OneHotCoder(inputCols=["c"], outputCols=["o"]).fit(df).transform(new)
    assert [(r.n, r.at) for r in arrays.select(F.size("o").alias("n"), F.array_position("o", 1).alias("at")).collect()] == \
        [(100_000, 1), (100_000, 100_000), (100_000, 0), (100_000, 0)]


def test_categories_without_a_name_or_a_value(spark):
    df = spark.createDataFrame([("", None), ("b", None), (None, None)], "c string, d string")
    got = Pipeline(stages=sparse_one_hot(["c", "d"], ["v", "w"])).fit(df).transform(df).collect()
    assert [list(r.v) for r in got] == [[1, 0, 0], [0, 1, 0], [0, 0, 1]] and all(list(r.w) == [1] for r in got)
