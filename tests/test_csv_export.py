"""CSV exports: what is written is read back unchanged, whatever the texts hold."""

import random

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from scorewise import schemas
from scorewise.sources import transactions as txs
from scorewise.sources.csv_export import NULL_FIELDS, import_csv_export, read_csv_export, write_csv_export

HEADER = schemas.TRANSACTIONS.fieldNames()


def _rows(n=300):
    rng = random.Random(6)
    parts = ["a", ",", '"', "\\", "\n", "\r\n", "\r", " ", "é", "\U0001f600", "NA", "'", "\t", ";", "#", "\\n"]
    text = lambda: rng.choice([None, "Null", "NA ", " x ", '"', "\\", "#x", "a\\", '\\"', "".join(rng.choices(parts, k=rng.randint(1, 8)))])
    whole = lambda: rng.choice([None, 0, -5, 2 ** 62, rng.randint(-10, 10 ** 12)])
    number = lambda: rng.choice([None, 0.1 + 0.2, -1e-300, 1.7e308, rng.uniform(-1e7, 1e7)])
    kinds = {"string": text, "bigint": whole, "double": number}
    rows = [tuple(kinds[f.dataType.simpleString()]() for f in schemas.TRANSACTIONS.fields) for _ in range(n)]
    return [tuple(None if v in NULL_FIELDS else v for v in row) for row in rows]


def _sorted(rows):
    return sorted(map(repr, map(tuple, rows)))


def test_export_and_import_give_the_same_rows(spark, tmp_path):
    rows = _rows()
    table = spark.createDataFrame(rows, schemas.TRANSACTIONS).repartition(3)
    write_csv_export(table, str(tmp_path / "one.csv"))
    first = import_csv_export(spark, str(tmp_path / "one.csv"))
    assert first.schema == schemas.TRANSACTIONS
    assert _sorted(first.collect()) == _sorted(rows)
    write_csv_export(first, str(tmp_path / "two.csv"))
    assert _sorted(import_csv_export(spark, str(tmp_path / "two.csv")).collect()) == _sorted(rows)


def test_columns_are_found_by_name_in_files_of_other_tools(spark, tmp_path):
    frame = pd.DataFrame(_rows(40), columns=HEADER, dtype=object)
    frame["CountryCode"] = pd.Series([256.0, None] * 20)  # a column with gaps is written with decimals
    frame["Other"] = "x"
    frame[["Other", *reversed(HEADER)]].to_csv(tmp_path / "export.csv", index=False)
    got = import_csv_export(spark, str(tmp_path / "export.csv")).toPandas()
    assert sorted(got["TransactionId"].dropna()) == sorted(frame["TransactionId"].dropna())
    assert got["CountryCode"].value_counts().to_dict() == {256: 20}


def test_every_null_field_is_null_in_every_column(spark, tmp_path):
    rows = [[f"'{k}", *[field] * (len(HEADER) - 1)] for k, field in enumerate(NULL_FIELDS)]
    pd.DataFrame(rows, columns=HEADER).to_csv(tmp_path / "export.csv", index=False)
    got = import_csv_export(spark, str(tmp_path / "export.csv")).collect()
    assert len(got) == len(NULL_FIELDS) and all(set(r[1:]) == {None} for r in got)


@pytest.fixture
def broken(tmp_path):
    # Made up: the second row's amount is no number and the third row lacks fields.
    good = dict.fromkeys(HEADER, "1") | {"TransactionStartTime": "2025-03-03T00:00:00Z"}
    lines = [",".join(HEADER), ",".join(good.values()), ",".join((good | {"Amount": "junk"}).values()), "1,2"]
    (tmp_path / "export.csv").write_text("\n".join(lines) + "\n")
    return str(tmp_path / "export.csv")


def test_unreadable_rows_fail_an_import_and_are_kept_apart_by_a_load(spark, broken, tmp_path):
    assert [r.unreadable for r in read_csv_export(spark, broken).collect()] == [[], ["Amount: junk"], ["row: 1,2"]]
    with pytest.raises(PySparkException, match="Amount: junk|row: 1,2"):
        import_csv_export(spark, broken).collect()
    report = txs.load_transactions(spark, broken, str(tmp_path / "out"))
    assert (report.n_input, report.n_typed, report.n_quarantined) == (3, 1, 2)
    kept = spark.read.parquet(report.quarantine_path)
    assert {r.raw_fields for r in kept.collect()} == {"Amount: junk", "row: 1,2"}


def test_missing_files_and_columns_are_errors(spark, tmp_path):
    with pytest.raises(PySparkException):
        import_csv_export(spark, str(tmp_path / "nothing.csv"))
    (tmp_path / "short.csv").write_text("TransactionId,Amount\n1,2\n")
    with pytest.raises(ValueError, match="BatchId"):
        import_csv_export(spark, str(tmp_path / "short.csv"))


def test_files_with_another_order_of_columns_are_not_mixed_up(spark, tmp_path):
    frame = pd.DataFrame([["1"] * len(HEADER)], columns=HEADER)
    (tmp_path / "export.csv").mkdir()
    frame.to_csv(tmp_path / "export.csv" / "a.csv", index=False)
    frame[HEADER[::-1]].to_csv(tmp_path / "export.csv" / "b.csv", index=False)
    with pytest.raises(Exception, match="header does not conform"):
        import_csv_export(spark, str(tmp_path / "export.csv")).collect()


def test_large_partition_is_exported_as_several_files(spark, tmp_path):
    write_csv_export(spark.range(600_000, numPartitions=1), str(tmp_path / "large.csv"))
    assert len(list((tmp_path / "large.csv").glob("*.csv"))) == 3
    assert spark.read.csv(str(tmp_path / "large.csv"), header=True).distinct().count() == 600_000
