"""Numeric expressions. Throughout the library NaN is treated as missing, like null."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, nanvl, var_samp, when

from splitframe.functions.columns import column

# Spark's built-in cast is too permissive for user data: it also accepts "3d", "Inf" and "NaN".
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"


def nan_as_null(value: Column) -> Column:
    """Replace NaN with null in a floating-point column."""
    return nanvl(value, lit(None))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def number(name: str) -> Column:
    """Cast the named numeric column to double, replacing NaN with null."""
    return nan_as_null(column(name).cast("double"))


def to_number(text: Column) -> Column:
    """Parse a finite decimal number (sign, exponent and surrounding spaces allowed), returning null if invalid."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def to_count(value: Column) -> Column:
    """Truncate a number toward zero, returning null if it does not fit in a bigint."""
    return value.try_cast("bigint")


def double_array(values: Iterable[float]) -> Column:
    """Build a literal array of doubles in a single JVM call, regardless of length."""
    literals = (f"double('{value!r}')" for value in values)
    return expr(f"array({', '.join(literals)})")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def sample_variance(value: Column) -> Column:
    """Aggregate the sample variance (divisor n - 1), returning exactly 0 if all values are equal.

    Merging partial results can introduce rounding error, giving a constant column a nonzero variance.
    """
    is_constant = (count(value) > 1) & (F.min(value) == F.max(value))
    return when(is_constant, 0.0).otherwise(nan_as_null(var_samp(value)))


def bin_number(value: Column, inner_edges: Sequence[float]) -> Column:
    """Return the 1-based index of the right-closed bin containing the value, or null for null input.

    Binary search over the edges keeps a value that falls exactly on an edge in the lower bin,
    which dividing by the bin width does not guarantee.
    """

    def binary_search(low: int, high: int) -> Column:
        if low == high:
            return lit(low + 1)
        middle = (low + high) // 2
        lower_half = when(value <= inner_edges[middle], binary_search(low, middle))
        return lower_half.otherwise(binary_search(middle + 1, high))

    return when(value.isNotNull(), binary_search(0, len(inner_edges)))
