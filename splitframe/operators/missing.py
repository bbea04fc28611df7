"""Drop or impute missing values.

Each function applies to all columns of its type (numeric or text), or to the subset in ``columns``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnan, lit, struct, when

from splitframe.distributed.checkpoints import materialize
from splitframe.distributed.quantiles import column_quantiles
from splitframe.distributed.stacking import column_stats, stack_columns
from splitframe.errors import require_choice
from splitframe.functions.columns import column, numeric_columns, text_columns
from splitframe.functions.logic import all_of
from splitframe.functions.numbers import nan_as_null, number
from splitframe.functions.text import empty_as_null

NUMERIC_FILLS = ("median", "mean", "zero")
TEXT_FILLS = ("mode", "label")

# Fill value for missing text when the imputation method is "label".
MISSING_LABEL = "Missing"


def drop_missing_numeric(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Remove rows with null or NaN in a numeric column."""
    values = map(column, numeric_columns(df, columns))
    return df.filter(all_of(value.isNotNull() & ~isnan(value) for value in values))


def drop_missing_categorical(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Remove rows with null in a text column. Empty strings are not treated as missing."""
    return df.filter(
        all_of(column(name).isNotNull() for name in text_columns(df, columns))
    )


def _compute_numeric_fills(
    df: DataFrame, names: Sequence[str], method: str
) -> dict[str, float | None]:
    if method == "median":
        return {
            name: median
            for name, (median,) in column_quantiles(df, names, [0.5]).items()
        }
    if method == "mean":
        means = column_stats(
            df, {name: number(name) for name in names}, mean=nan_as_null(avg("value"))
        )
        return {row.column_name: row.mean for row in means.collect()}
    return dict.fromkeys(names, 0.0)


def fill_numbers(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace null and NaN with each column's fill value, or with zero if that value is None."""
    return df.withColumns(
        {
            name: coalesce(number(name), lit(value or 0.0))
            for name, value in fill_values.items()
        }
    )


def impute_numeric(
    df: DataFrame, method: str = "median", columns: Sequence[str] | None = None
) -> DataFrame:
    """Fill null and NaN with the column's exact median, its mean or zero.

    An all-missing column is filled with zero. Columns are cast to double to avoid truncating fill values.
    """
    require_choice("numeric fill", method, NUMERIC_FILLS)
    return fill_numbers(
        df, _compute_numeric_fills(df, numeric_columns(df, columns), method)
    )


def _mode_candidates(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return a (negated count, value) struct per column and non-empty value; the minimum is the mode."""
    values = stack_columns(df, map(column, names)).filter(col("value") != "")
    counts = values.groupBy("column_index", "value").agg((-count("*")).alias("rarity"))
    return counts.select("column_index", struct("rarity", "value").alias("candidate"))


def _collect_modes(
    candidates: DataFrame, names: Sequence[str]
) -> dict[str, str | None]:
    modes = candidates.groupBy("column_index").agg(F.min("candidate")["value"])
    return {
        **dict.fromkeys(names),
        **{names[index]: mode for index, mode in modes.collect()},
    }


def column_modes(df: DataFrame, names: Sequence[str]) -> dict[str, str | None]:
    """Return each text column's most frequent non-empty value, breaking ties by lowest code point.

    Values are counted with ``groupBy`` because Spark's ``mode`` holds all of them in a single task.
    """
    return _collect_modes(_mode_candidates(df, names), names)


def modes_and_levels(
    df: DataFrame, names: Sequence[str], level_cols: Sequence[str]
) -> tuple[dict[str, str | None], DataFrame]:
    """Compute ``column_modes`` and the distinct non-empty values of ``level_cols`` in a single scan."""
    index = col("column_index")
    value = col("candidate.value")
    level = when(index.isin([names.index(name) for name in level_cols]), value).alias(
        "level"
    )
    candidates = materialize(
        _mode_candidates(df, names)
        .groupBy(index, level)
        .agg(F.min("candidate").alias("candidate"))
    )
    return _collect_modes(candidates, names), candidates.select(
        *(when(index == names.index(name), value).alias(name) for name in level_cols)
    )


def fill_texts(df: DataFrame, fill_values: Mapping[str, str | None]) -> DataFrame:
    """Replace nulls and empty strings with each column's fill value."""
    return df.withColumns(
        {
            name: coalesce(empty_as_null(column(name)), lit(value))
            for name, value in fill_values.items()
        }
    )


def impute_categorical(
    df: DataFrame, method: str = "mode", columns: Sequence[str] | None = None
) -> DataFrame:
    """Fill nulls and empty strings with the column's mode, or with the label ``Missing``.

    With mode imputation, an all-missing column has no mode and becomes all null.
    """
    require_choice("text fill", method, TEXT_FILLS)
    names = text_columns(df, columns)
    return fill_texts(
        df,
        (
            column_modes(df, names)
            if method == "mode"
            else dict.fromkeys(names, MISSING_LABEL)
        ),
    )
