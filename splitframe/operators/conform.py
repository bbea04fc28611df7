"""Conform legacy, hand-edited or all-string tables to the experiment's fixed schemas.

Conforming adds missing columns, drops unknown ones and parses strings to the target type. It is
idempotent. ``keep`` lists extra columns to pass through ahead of the schema columns, and
``extra_sources`` lists source labels to preserve instead of classifying them as scripted traffic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from splitframe import schemas
from splitframe.functions.columns import column
from splitframe.functions.dates import parse_log_time
from splitframe.functions.labels import normalize_data_source
from splitframe.functions.numbers import (
    INTEGER_PATTERN,
    finite_or_null,
    to_count,
    to_number,
)
from splitframe.functions.text import empty_as_null, null_as_empty, to_flag
from splitframe.vocabulary import SIMULATED

# Name of the event time column in CSV logs.
CSV_TIME_COLUMN = "timestamp"


def _parse_text(text: Column, field: StructField) -> Column:
    match field.dataType:
        case StringType():
            return text
        case BooleanType():
            return to_flag(text)
        case DoubleType():
            return to_number(text)
        case LongType():
            parsed_integer = when(text.rlike(INTEGER_PATTERN), to_count(text))
            return parsed_integer.otherwise(to_count(to_number(text)))
        case _:
            return parse_log_time(text)


def _conform_column(df: DataFrame, field: StructField) -> Column:
    if field.name not in df.columns:
        return _parse_text(lit(""), field)
    value = column(field.name)
    if isinstance(df.schema[field.name].dataType, StringType):
        return _parse_text(value, field)
    match field.dataType:
        case BooleanType():
            return coalesce(value.cast("boolean"), lit(False))
        case DoubleType():
            return finite_or_null(value.cast("double"))
        case _:
            return value.try_cast(field.dataType)


def conform(df: DataFrame, schema: StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Project a table onto a schema. Missing columns default to empty for strings, false for booleans, else null."""
    return df.select(
        *map(column, keep),
        *(_conform_column(df, field).alias(field.name) for field in schema),
    )


def with_normalized_source(
    df: DataFrame, default: Column | str, extra_sources: Sequence[str]
) -> DataFrame:
    """Normalize ``data_source`` on every row, using ``default`` for untagged rows."""
    label = _conform_column(df, schemas.EVENT_LOG["data_source"])
    return df.withColumn(
        "data_source", normalize_data_source(label, default, extra_sources)
    )


def normalize_time_column(df: DataFrame) -> DataFrame:
    """Rename the CSV event time column to ``logged_at``, unless ``logged_at`` already exists."""
    return (
        df
        if "logged_at" in df.columns
        else df.withColumnRenamed(CSV_TIME_COLUMN, "logged_at")
    )


def conform_event_log(
    df: DataFrame,
    default_source: Column | str = SIMULATED,
    keep: Sequence[str] = (),
    extra_sources: Sequence[str] = (),
) -> DataFrame:
    """Conform an event log to the current schema and normalize its data source."""
    return conform(
        with_normalized_source(
            normalize_time_column(df), default_source, extra_sources
        ),
        schemas.EVENT_LOG,
        keep,
    )


def conform_session_summary(
    df: DataFrame,
    default_source: Column | str = SIMULATED,
    keep: Sequence[str] = (),
    extra_sources: Sequence[str] = (),
) -> DataFrame:
    """Conform session summaries to the current schema and normalize their data source."""
    return conform(
        with_normalized_source(df, default_source, extra_sources),
        schemas.SESSION_SUMMARY,
        keep,
    )


def conform_manifest(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform a manifest to the current schema. Missing sources default to simulated; others are unchanged."""
    source = coalesce(empty_as_null(col("data_source")), lit(SIMULATED))
    return conform(df, schemas.MANIFEST, keep).withColumn("data_source", source)


def fill_nulls_with_empty(df: DataFrame, *names: str) -> DataFrame:
    """Replace nulls with empty strings in the given columns, matching the logger's output."""
    return df.withColumns({name: null_as_empty(column(name)) for name in names})
