"""Transactions as CSV files: writing an export, and reading one back without changing a value.

Columns are found by the names in the header, so their order doesn't matter. A quoted field may hold commas,
line breaks and doubled quotes; for that a file is read by one task, so a large export should be many files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewise import schemas

#: Fields that mean "no value" in every column, if they are exactly this text.
NULL_FIELDS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
               "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
#: Texts of more or fewer fields than the header has.
BROKEN_ROW = "_broken_row"
UNREADABLE = "unreadable"
#: Rows in a written file at most, since a file is read by one task.
ROWS_PER_FILE = 250_000

_QUOTING = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv_export(transactions: DataFrame, path: str) -> None:
    """Write a table as CSV files of up to ROWS_PER_FILE rows with a header each, nulls as empty fields; an error if path exists."""
    transactions.write.options(**_QUOTING, quoteAll=True, nullValue="", emptyValue="", maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def _number(text: Column, kind: T.DataType) -> Column:
    """The number of a field, or null. A whole number may be written with decimals, as tools do for columns with gaps."""
    if isinstance(kind, T.DoubleType):
        return text.try_cast("double")
    exact = text.try_cast("decimal(38,10)")
    return F.when(exact == F.floor(exact), exact.try_cast(kind))


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType = schemas.TRANSACTIONS) -> DataFrame:
    """The rows of a CSV export with the columns and types of schema, and a column unreadable.

    unreadable lists the columns whose text is no number though one is due, as 'name: text', and a row with more or fewer
    fields than the header has as one such entry; it is empty for good rows. All files of an export have the same header; one that differs from the
    first file's is an error, as is a header without one of the columns. Other columns are left out.
    """
    header = spark.read.options(**_QUOTING, multiLine=True).csv(path).columns
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise ValueError(f"no column {', '.join(missing)} in the header of {path}")
    as_text = T.StructType([T.StructField(name, T.StringType()) for name in [*header, BROKEN_ROW]])
    # Without enforceSchema Spark compares each file's header with these names.
    raw = spark.read.options(**_QUOTING, multiLine=True, enforceSchema=False, columnNameOfCorruptRecord=BROKEN_ROW).schema(as_text).csv(path)

    values, problems = [], [F.when(F.col(BROKEN_ROW).isNotNull(), F.concat(F.lit("row: "), BROKEN_ROW))]
    for field in schema.fields:
        name = f"`{field.name}`"
        text = F.when(~F.col(name).isin(*NULL_FIELDS), F.col(name))
        if isinstance(field.dataType, T.StringType):
            values.append(text.alias(field.name))
        else:
            number = _number(text, field.dataType)
            values.append(number.alias(field.name))
            problems.append(F.when(text.isNotNull() & number.isNull(), F.concat(F.lit(f"{field.name}: "), text)))
    return raw.select(*values, F.array_compact(F.array(*problems)).alias(UNREADABLE))


def import_csv_export(spark: SparkSession, path: str, schema: T.StructType = schemas.TRANSACTIONS) -> DataFrame:
    """One typed row per row of an export. A field or row that can't be read fails the job and is named in the error.

    Use read_csv_export() to go on without such rows and keep them apart.
    """
    rows = read_csv_export(spark, path, schema)
    checked = F.when(F.size(UNREADABLE) > 0, F.raise_error(F.concat(F.lit("unreadable in the export: "), F.array_join(UNREADABLE, "; "))).cast("boolean")).otherwise(True)
    return rows.where(checked).drop(UNREADABLE)
