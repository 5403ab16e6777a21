"""Input tables stored as ``<name>.parquet`` files or directories under one data directory."""

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table."""
    return spark.read.parquet(table_path(data_dir, name))
