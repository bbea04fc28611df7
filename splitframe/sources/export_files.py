"""Read web-analytics export files whose header names and column order vary by file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from splitframe.functions.text import empty_as_null
from splitframe.operators.analytics_export import (
    MISSING_COLUMN_DEFAULTS,
    HEADER_ALIASES,
)
from splitframe.sources.csv_collections import parse_csv_collection
from splitframe.sources.delimited import header_position, extract_named_records

# Sort keys that put records from all files in export order.
RECORD_ORDER = ("export_id", "record_no")


def parse_export_files(
    spark: SparkSession, path: str, packed: bool = False
) -> DataFrame:
    """Parse a folder or packed table of exports, also rejecting all rows of any export without a session column."""
    tables = parse_csv_collection(spark, path, "export_id", "file_name", packed)
    missing_session_reason = when(
        header_position(HEADER_ALIASES["session_id"]).isNull(), "no session column"
    )
    return tables.withColumn("reason", coalesce("reason", missing_session_reason))


def extract_export_records(tables: DataFrame) -> DataFrame:
    """Return the records of readable exports with canonical column names. Empty cells become null."""
    records = extract_named_records(tables, HEADER_ALIASES, MISSING_COLUMN_DEFAULTS)
    return records.select(
        *RECORD_ORDER,
        *(empty_as_null(col(name)).alias(name) for name in HEADER_ALIASES)
    )
