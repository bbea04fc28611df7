"""Row filters, filter options and table preview for the exploration view."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from splitframe.distributed.stacking import (
    column_stats,
    stack_columns,
    stacked_column_name,
)
from splitframe.functions.columns import column, data_columns, numeric_columns
from splitframe.functions.numbers import number

PREVIEW_ROWS = 10

# Doubles of at least this magnitude have no fractional part.
_INTEGRAL_DOUBLE_THRESHOLD = float(2**52)


def filter_range(
    df: DataFrame, name: str | None, bounds: tuple[float, float] | None
) -> DataFrame:
    """Keep rows whose numeric value is within the inclusive bounds, dropping missing values.

    Returns ``df`` unchanged if ``bounds`` is None or ``name`` is not a numeric column.
    """
    if bounds is None or name not in numeric_columns(df):
        return df
    return df.filter(column(name).between(*bounds))


def filter_levels(
    df: DataFrame, name: str | None, levels: Collection[str] | None
) -> DataFrame:
    """Keep rows whose non-numeric value, cast to string, is in ``levels``. Include None to keep nulls.

    Returns ``df`` unchanged if ``levels`` is None or the column is missing or numeric.
    """
    if levels is None or name not in df.columns or name in numeric_columns(df):
        return df
    is_selected = (
        column(name)
        .cast("string")
        .isin([level for level in levels if level is not None])
    )
    return df.filter(
        is_selected | column(name).isNull() if None in levels else is_selected
    )


def filter_domains(df: DataFrame, position: str | None = None) -> DataFrame:
    """Return the available filter options for each column.

    Numeric columns produce one row with the min, max and slider bounds rounded outward to integers.
    Other columns produce one row per distinct value, cast to string and including null.
    """
    numeric_cols = numeric_columns(df, data_columns(df, position))
    non_numeric_cols = [
        name for name in data_columns(df, position) if name not in numeric_cols
    ]
    distinct_df = stack_columns(
        df, (column(name).cast("string") for name in non_numeric_cols)
    ).distinct()
    levels_df = distinct_df.select(
        stacked_column_name(non_numeric_cols),
        col("value").cast("string").alias("level_value"),
    )
    low = F.min("value").cast("double")
    high = F.max("value").cast("double")
    ranges_df = column_stats(
        df,
        {name: number(name) for name in numeric_cols},
        min_value=low,
        max_value=high,
        slider_min=when(F.abs(low) < _INTEGRAL_DOUBLE_THRESHOLD, floor(low)).otherwise(
            low
        ),
        slider_max=when(F.abs(high) < _INTEGRAL_DOUBLE_THRESHOLD, ceil(high)).otherwise(
            high
        ),
    ).drop("n_rows")
    return levels_df.unionByName(ranges_df, allowMissingColumns=True)


def preview(
    df: DataFrame, position: str | None = None, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n_rows`` rows ordered by ``position``, or arbitrary rows if it is None."""
    return (df if position is None else df.orderBy(column(position))).limit(n_rows)
