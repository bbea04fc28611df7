"""Helpers for referencing and validating DataFrame columns, and selecting them by type."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from splitframe.errors import InputError

FLOATING_TYPES = (FloatType, DoubleType)
TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)

_ROLES = {NumericType: "numeric", StringType: "categorical", DateType: "date"}


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def get_column_role(data_type: DataType) -> str:
    """Classify a data type as numeric, categorical, date or other."""
    return next(
        (
            role
            for base_type, role in _ROLES.items()
            if isinstance(data_type, base_type)
        ),
        "other",
    )


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``InputError`` if any of the named columns is missing."""
    missing_cols = [name for name in names if name not in df.columns]
    if missing_cols:
        raise InputError(f"Unknown columns {missing_cols}; the table has {df.columns}.")


def data_columns(df: DataFrame, position_col: str | None = None) -> list[str]:
    """Return all column names except ``position_col``, which holds a row's position in its file."""
    return [name for name in df.columns if name != position_col]


def columns_of_type(
    df: DataFrame,
    data_types: type | tuple[type, ...],
    subset: Sequence[str] | None = None,
) -> list[str]:
    """Return the names of columns of the given types in schema order, optionally limited to ``subset``."""
    require_columns(df, subset or ())
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_types)
        and (subset is None or field.name in subset)
    ]


def numeric_columns(df: DataFrame, subset: Sequence[str] | None = None) -> list[str]:
    """Return the numeric column names in schema order."""
    return columns_of_type(df, NumericType, subset)


def text_columns(df: DataFrame, subset: Sequence[str] | None = None) -> list[str]:
    """Return the string column names in schema order."""
    return columns_of_type(df, StringType, subset)


def require_numeric(df: DataFrame, *names: str) -> None:
    """Raise ``InputError`` if any of the named columns is missing or not numeric."""
    numeric_cols = numeric_columns(df, names)
    non_numeric_cols = [name for name in names if name not in numeric_cols]
    if non_numeric_cols:
        raise InputError(f"Columns {non_numeric_cols} must be numeric.")


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row, however often it is referenced.

    Catalyst inlines a plain projection into downstream filters and lambdas, but not a generator.
    """
    fields = (value.alias(name) for name, value in columns.items())
    return df.select("*", inline(array(struct(*fields))))
