"""Cap or remove outliers using interquartile range (IQR) fences.

Non-numeric columns are ignored, and a missing value is never an outlier.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, lit, when

from splitframe.distributed.checkpoints import materialize
from splitframe.distributed.quantiles import (
    COUNT_COL,
    column_quantiles,
    weighted_quantiles,
)
from splitframe.functions.columns import numeric_columns
from splitframe.functions.logic import all_of
from splitframe.functions.numbers import clamp, number

# Fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class Fences:
    """Inclusive bounds for a column's non-outlier values. Unbounded by default."""

    low: float = -math.inf
    high: float = math.inf

    @classmethod
    def from_quartiles(cls, q1: float | None, q3: float | None) -> "Fences":
        if q1 is None or q3 is None or not math.isfinite(q3 - q1):
            return cls()
        return cls(q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1))

    def within(self, other: "Fences") -> "Fences":
        """Return the intersection of this range and ``other``."""
        return Fences(max(self.low, other.low), min(self.high, other.high))

    def allow(self, value: float | None) -> bool:
        return value is None or self.low <= value <= self.high


def fit_fences(
    df: DataFrame, columns: Sequence[str], approximate: bool = False
) -> dict[str, Fences]:
    """Compute the fences for each selected column from exact or approximate quartiles."""
    quartiles = column_quantiles(
        df, numeric_columns(df, columns), [0.25, 0.75], approximate
    )
    return {name: Fences.from_quartiles(q1, q3) for name, (q1, q3) in quartiles.items()}


def clamp_to_fences(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Clamp values to their fences. Columns are cast to double to avoid truncating the bounds."""
    return df.withColumns(
        {name: clamp(number(name), f.low, f.high) for name, f in fences.items()}
    )


def within_fences(fences: Mapping[str, Fences]) -> Column:
    """Return whether each of a row's values is missing or within its fences. The result is never null."""
    # Use a separate predicate per column: below a join, a single condition over many rescaled columns
    # makes Catalyst derive a constraint for every subset of them.
    return all_of(
        coalesce(number(name).between(f.low, f.high), lit(True))
        for name, f in fences.items()
    )


def cap_outliers(
    df: DataFrame, columns: Sequence[str], approximate: bool = False
) -> DataFrame:
    """Clamp the selected columns to their fences."""
    return clamp_to_fences(df, fit_fences(df, columns, approximate))


def remove_outliers(
    df: DataFrame, columns: Sequence[str], approximate: bool = False
) -> DataFrame:
    """Remove rows with an outlier in any selected column. All fences are fitted on the full input."""
    return df.filter(within_fences(fit_fences(df, columns, approximate)))


def _fit_iterative_fences(
    df: DataFrame, names: Sequence[str]
) -> list[dict[str, Fences]]:
    """Return each column's cumulative fences after every iteration that removes rows."""
    values = (number(name).alias(name) for name in names)
    value_counts = materialize(df.groupBy(*values).agg(count("*").alias(COUNT_COL)))
    fences = dict.fromkeys(names, Fences())
    fence_history = []
    while True:
        remaining = value_counts.filter(within_fences(fences))
        quantiles = weighted_quantiles(
            remaining, names, [0.0, 0.25, 0.75, 1.0], COUNT_COL
        )
        fences = {
            name: Fences.from_quartiles(q1, q3).within(fences[name])
            for name, (_, q1, q3, _) in quantiles.items()
        }
        if all(
            fences[name].allow(min_value) and fences[name].allow(max_value)
            for name, (min_value, _, _, max_value) in quantiles.items()
        ):
            return fence_history
        fence_history.append(fences)


def flag_outliers_iteratively(
    df: DataFrame, columns: Sequence[str], output_col: str = "removed_in_round"
) -> DataFrame:
    """Repeat outlier removal until convergence, and flag each row with the iteration that removes it.

    Rows that are never removed get null. The rows left after an iteration are those within all fences
    so far, so each iteration filters the same table of value combination counts and lineage does not grow.
    """
    names = numeric_columns(df, columns)
    fence_history = _fit_iterative_fences(df, names) if names else []
    removal_exprs = (
        when(~within_fences(fences), index)
        for index, fences in enumerate(fence_history, start=1)
    )
    return df.withColumn(output_col, coalesce(*removal_exprs, lit(None).cast("int")))
