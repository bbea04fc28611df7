"""Feature engineering transforms. Each is a lightweight specification of columns to derive from a table."""

import math
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, log1p, sqrt, try_divide

from splitframe.errors import InputError
from splitframe.functions.columns import column, require_columns, require_numeric
from splitframe.functions.dates import date_parts
from splitframe.functions.names import base_name, sanitize_headers
from splitframe.functions.numbers import (
    bin_number,
    clamp,
    finite_or_null,
    nan_as_null,
    number,
)
from splitframe.operators.date_columns import parse_date_column

# Fallback used when the requested feature name has no alphanumeric characters.
UNNAMED_FEATURE = "new_feature"

# The outer bin edges are padded by this fraction of the range so that they include the minimum and maximum.
EDGE_MARGIN = 0.001


@dataclass(frozen=True)
class Feature(ABC):
    """Base class for derived columns. ``name`` is sanitized, and used as a prefix for multi-column features."""

    name: str

    @property
    def safe_name(self) -> str:
        return (
            base_name(self.name)
            if re.search("[A-Za-z0-9]", self.name)
            else UNNAMED_FEATURE
        )

    @abstractmethod
    def derive(self, df: DataFrame) -> dict[str, Column]:
        """Return the new column expressions by name, fitting any required statistics on ``df``."""

    def columns_for(self, df: DataFrame) -> dict[str, Column]:
        """Call ``derive``, rejecting names that differ only in case from an existing column, which Spark would overwrite."""
        columns = self.derive(df)
        existing_names = {name.lower(): name for name in df.columns}
        for name in columns:
            if (existing_name := existing_names.get(name.lower(), name)) != name:
                raise InputError(
                    f"The feature {name!r} differs from the column {existing_name!r} only in case; rename it."
                )
        return columns

    def __call__(self, df: DataFrame) -> DataFrame:
        """Add the feature, as in ``df.transform(Log("log mass", "mass"))``."""
        return df.withColumns(self.columns_for(df))


def _operand(df: DataFrame, name: str) -> Column:
    require_numeric(df, name)
    return number(name)


@dataclass(frozen=True)
class Log(Feature):
    """The log transform ln(1 + x), with negative inputs clamped to zero."""

    column: str

    def derive(self, df: DataFrame) -> dict[str, Column]:
        return {self.safe_name: log1p(clamp(_operand(df, self.column), 0.0, math.inf))}


@dataclass(frozen=True)
class Sqrt(Feature):
    """The square root, with negative inputs clamped to zero."""

    column: str

    def derive(self, df: DataFrame) -> dict[str, Column]:
        return {self.safe_name: sqrt(clamp(_operand(df, self.column), 0.0, math.inf))}


@dataclass(frozen=True)
class Product(Feature):
    """An interaction term: the product of two columns, computed as a double to avoid integer overflow."""

    left: str
    right: str

    def derive(self, df: DataFrame) -> dict[str, Column]:
        return {
            self.safe_name: nan_as_null(
                _operand(df, self.left) * _operand(df, self.right)
            )
        }


@dataclass(frozen=True)
class Ratio(Feature):
    """The quotient of two columns; null where the denominator is zero."""

    numerator: str
    denominator: str

    def derive(self, df: DataFrame) -> dict[str, Column]:
        quotient = try_divide(
            _operand(df, self.numerator), _operand(df, self.denominator)
        )
        return {self.safe_name: nan_as_null(quotient)}


@dataclass(frozen=True)
class DateParts(Feature):
    """String columns ``_year``, ``_month`` and ``_weekday`` extracted from a date, timestamp or date string."""

    column: str

    def derive(self, df: DataFrame) -> dict[str, Column]:
        parts = date_parts(parse_date_column(df, self.column))
        return {f"{self.safe_name}_{part}": value for part, value in parts.items()}


def _bin_edges(low: float, high: float, n_bins: int) -> list[float]:
    if low == high:
        margin = (abs(low) or 1.0) * EDGE_MARGIN
        return [
            low + margin * (2 * index - n_bins) / n_bins for index in range(n_bins + 1)
        ]
    span = high - low
    inner_edges = (low + index * (span / n_bins) for index in range(1, n_bins))
    return [low - span * EDGE_MARGIN, *inner_edges, high + span * EDGE_MARGIN]


def _interval_labels(edges: list[float]) -> list[str]:
    """Format labels like ``(1.5,3.25]`` with the fewest significant digits (at least three) that keep edges distinct."""
    for digits in range(3, 18):
        formatted_edges = [f"{edge:.{digits}g}" for edge in edges]
        if len(set(formatted_edges)) == len(formatted_edges):
            break
    return [f"({low},{high}]" for low, high in pairwise(formatted_edges)]


@dataclass(frozen=True)
class Bins(Feature):
    """Equal-width binning that labels each value with one of ``count`` right-closed intervals.

    With ``details``, the output columns are ``_no``, ``_low``, ``_high`` and ``_label`` instead.
    Non-finite values produce null.
    """

    column: str
    count: int = 4
    details: bool = False

    def __post_init__(self) -> None:
        if self.count < 2:
            raise InputError(f"Binning needs at least 2 bins; got {self.count}.")

    def derive(self, df: DataFrame) -> dict[str, Column]:
        value = finite_or_null(_operand(df, self.column))
        low, high = df.agg(F.min(value), F.max(value)).first()
        edges = _bin_edges(low or 0.0, high or 0.0, self.count)
        bin_no = bin_number(value, edges[1:-1])
        label = get(lit(_interval_labels(edges)), bin_no - 1)
        if not self.details:
            return {self.safe_name: label}
        return {
            f"{self.safe_name}_no": bin_no,
            f"{self.safe_name}_low": get(lit(edges), bin_no - 1),
            f"{self.safe_name}_high": get(lit(edges), bin_no),
            f"{self.safe_name}_label": label,
        }


@dataclass(frozen=True)
class OneHot(Feature):
    """One-hot encoding with one 0/1 column per level. Nulls encode as all zeros.

    ``levels`` fixes the output columns in advance, e.g. when new data must match a trained model.
    Each level adds a column to the schema, so ``max_levels`` can guard against high cardinality.
    ``one_hot_cells`` returns the same flags in long format without collecting levels to the driver.
    """

    column: str
    levels: Sequence[str] | None = None
    max_levels: int | None = None

    def fitted(self, df: DataFrame) -> "OneHot":
        """Return a copy with levels fitted on ``df`` in code point order, or ``self`` if levels are already set."""
        require_columns(df, [self.column])
        if self.levels is not None:
            return self
        levels_df = df.select(self._text().alias("level")).dropna().distinct()
        if self.max_levels is not None and levels_df.count() > self.max_levels:
            raise InputError(
                f"Column {self.column!r} has more than {self.max_levels} levels; "
                "raise max_levels or label-encode it instead."
            )
        return replace(
            self, levels=tuple(sorted(row.level for row in levels_df.collect()))
        )

    def derive(self, df: DataFrame) -> dict[str, Column]:
        levels = self.fitted(df).levels
        return {
            f"{self.safe_name}_{suffix}": self._text().eqNullSafe(level).cast("int")
            for suffix, level in zip(sanitize_headers(levels), levels)
        }

    def _text(self) -> Column:
        return column(self.column).cast("string")
