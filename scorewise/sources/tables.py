"""Read the service's tables from a data folder with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewise import schemas
from scorewise.session import file_system
from scorewise.sources.csv_export import UNREADABLE, read_csv_export


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; known tables get their declared schema."""
    reader = spark.read
    schema = schemas.BY_NAME.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """(folder, file name pattern) from which a table's files are read as a stream.

    A table that is a folder of part files is streamed as that folder, one that is a single file by its
    name in the data folder.
    """
    fs, path = file_system(spark, table_path(data_dir, name))
    return (table_path(data_dir, name), None) if fs.getFileStatus(path).isDirectory() else (data_dir, f"{name}.parquet")


def spread_across_cores(df: DataFrame) -> DataFrame:
    """Spread an input that arrives as fewer splits than the session has cores.

    Request bodies carry JSON that is parsed row by row; a small request table
    stored as one file with one row group would otherwise be parsed by a single
    task.  An input that already has at least as many splits as cores - any
    large table - is returned as it is, so no shuffle is added where the scan
    is already parallel.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_requests(spark: SparkSession, data_dir: str, name: str = "scoring_requests") -> DataFrame:
    """A request table, spread over the cores for its per-row JSON work."""
    return spread_across_cores(read_table(spark, data_dir, name))


def is_csv(path: str) -> bool:
    return path.lower().rstrip("/").endswith(".csv")


def read_transaction_export(spark: SparkSession, path: str) -> DataFrame:
    """The export as stored, with the declared schema (Parquet, or CSV with a header).

    A number that can't be read from a CSV field is null; load_transactions() keeps such rows apart.
    """
    if is_csv(path):
        return read_csv_export(spark, path).drop(UNREADABLE)
    return spark.read.schema(schemas.TRANSACTIONS).parquet(path)


def transactions_path(spark: SparkSession, data_dir: str) -> str:
    """``<data_dir>/transactions.parquet``, or ``transactions.csv`` where only that exists."""
    stored, export = table_path(data_dir, "transactions"), f"{data_dir.rstrip('/')}/transactions.csv"
    exists = lambda name: (lambda fs, path: fs.exists(path))(*file_system(spark, name))
    return export if not exists(stored) and exists(export) else stored


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transaction_export(spark, transactions_path(spark, data_dir))


def read_stored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions with the columns and types that are stored; a CSV export has the declared ones."""
    path = transactions_path(spark, data_dir)
    return read_transaction_export(spark, path) if path.endswith(".csv") else spark.read.parquet(path)


def read_feature_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_spec")
