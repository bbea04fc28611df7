"""Jobs that maintain the stored manifest of simulated sessions enrolled in each run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from splitframe import schemas
from splitframe.operators.conform import conform_manifest
from splitframe.session import create_small_dataframe
from splitframe.sources.formats import PARQUET, infer_format_from_extension
from splitframe.sources.storage import Location
from splitframe.sources.tables import (
    append_table,
    recover_replacement,
    read_or_empty,
    replace_table,
)
from splitframe.vocabulary import SIMULATED


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored manifest as is, or return an empty DataFrame if it does not exist."""
    return read_or_empty(spark, path, schemas.MANIFEST)


def append_manifest_rows(new_sessions: DataFrame, path: str) -> None:
    """Append sessions as simulated traffic, first creating the manifest or migrating its schema if needed."""
    location = Location(new_sessions.sparkSession, path)
    recover_replacement(location)
    file_format = infer_format_from_extension(location) or PARQUET
    existing = read_manifest(location.spark, path)
    if (
        existing.dtypes != conform_manifest(existing).dtypes
        or location.any_data_file() == location
    ):
        replace_table(conform_manifest(existing), path, file_format)
    append_table(
        conform_manifest(new_sessions).withColumn("data_source", lit(SIMULATED)),
        path,
        file_format,
    )


def reset_manifest(spark: SparkSession, path: str) -> None:
    """Start a new study by replacing the existing manifest with an empty table that has the manifest schema."""
    replace_table(
        create_small_dataframe(spark, [], schemas.MANIFEST),
        path,
        infer_format_from_extension(Location(spark, path)) or PARQUET,
    )
