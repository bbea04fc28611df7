"""Helpers for locating and loading the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

# Column in user tables that holds each row's position in the uploaded file.
ROW_POSITION = "row_pos"


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table."""
    return spark.read.parquet(table_path(data_dir, name))
