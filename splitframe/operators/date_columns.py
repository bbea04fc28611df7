"""Date column detection and conversion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, try_divide, when
from pyspark.sql.types import StringType

from splitframe.distributed.stacking import column_stats
from splitframe.errors import InputError
from splitframe.functions.columns import (
    TEMPORAL_TYPES,
    column,
    columns_of_type,
    require_columns,
    text_columns,
)
from splitframe.functions.dates import parse_date
from splitframe.functions.text import is_blank

# Minimum fraction of rows that must be dates or blank for a string column to be treated as a date column.
MIN_DATE_SHARE = 0.8

_KNOWN_DATE = "2000-01-01"


def parse_date_column(df: DataFrame, name: str) -> Column:
    """Convert a string, date or timestamp column to dates. Unparseable strings become null."""
    require_columns(df, [name])
    data_type = df.schema[name].dataType
    if isinstance(data_type, StringType):
        return parse_date(column(name))
    if isinstance(data_type, TEMPORAL_TYPES):
        return column(name).cast("date")
    raise InputError(f"Column {name!r} holds {data_type.simpleString()}, not dates.")


def convert_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the given columns to dates."""
    return df.withColumns({name: parse_date_column(df, name) for name in columns})


def profile_date_columns(df: DataFrame, min_share: float = MIN_DATE_SHARE) -> DataFrame:
    """Return row, blank and parsed counts and a ``converted`` flag for each string, date or timestamp column.

    Date and timestamp columns are always flagged. A string column is flagged if at least one value
    parses as a date, and dates and blanks together make up at least ``min_share`` of the rows.
    """
    temporal_cols = columns_of_type(df, TEMPORAL_TYPES)
    # Non-null temporal values are always valid dates, so substitute a placeholder that skips parsing.
    string_exprs = {name: column(name) for name in text_columns(df)}
    string_exprs |= {
        name: when(column(name).isNotNull(), _KNOWN_DATE) for name in temporal_cols
    }
    value = col("value")
    counts_df = column_stats(
        df,
        string_exprs,
        n_filled=count_if(~is_blank(value)),
        n_parsed=count(when((value == _KNOWN_DATE) | parse_date(value).isNotNull(), 1)),
    ).withColumn("n_blank", col("n_rows") - col("n_filled"))
    valid_share = try_divide(col("n_parsed") + col("n_blank"), col("n_rows"))
    should_convert = col("column_name").isin(temporal_cols) | (
        (col("n_parsed") > 0) & (valid_share >= min_share)
    )
    return counts_df.select(
        "column_name",
        "n_rows",
        "n_blank",
        "n_parsed",
        should_convert.alias("converted"),
    )


def find_date_columns(df: DataFrame, min_share: float = MIN_DATE_SHARE) -> list[str]:
    """Return the columns that ``profile_date_columns`` flags for conversion, in schema order."""
    profiles = profile_date_columns(df, min_share).filter("converted").collect()
    date_cols = {row.column_name for row in profiles}
    return [name for name in df.columns if name in date_cols]
