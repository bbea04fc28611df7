"""Cleaning steps that need no fitted statistics: column renaming, whitespace trimming and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitframe.functions.columns import (
    FLOATING_TYPES,
    column,
    columns_of_type,
    data_columns,
    text_columns,
)
from splitframe.functions.names import sanitize_headers
from splitframe.functions.numbers import nan_as_null
from splitframe.functions.text import trimmed


def standardize_names(df: DataFrame) -> DataFrame:
    """Sanitize column names and make them case-insensitively unique."""
    return df.toDF(*sanitize_headers(df.columns))


def trim_whitespace(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces, tabs, CRs and LFs from every string column."""
    return df.withColumns({name: trimmed(column(name)) for name in text_columns(df)})


def nullify_nans(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = columns_of_type(df, FLOATING_TYPES)
    return df.withColumns({name: nan_as_null(column(name)) for name in float_cols})


def drop_duplicate_rows(df: DataFrame, position: str | None = None) -> DataFrame:
    """Deduplicate on all data columns, keeping the first row by ``position`` if given.

    NaN is converted to null and nulls compare equal. Partial aggregation removes duplicates before
    the shuffle, so heavily duplicated rows do not cause skew.
    """
    df = nullify_nans(df)
    if position is None:
        return df.distinct()
    grouped = df.groupBy(*map(column, data_columns(df, position)))
    return grouped.agg(F.min(column(position)).alias(position)).select(
        *map(column, df.columns)
    )
