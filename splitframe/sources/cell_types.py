"""Supported cell types for user files, and type inference from text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from splitframe.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from splitframe.vocabulary import MISSING_TEXT

BOOLEAN = "boolean"
INTEGER = "integer"
DOUBLE = "double"
DATE = "date"
TEXT = "text"
NUMERIC_TYPES = (INTEGER, DOUBLE)

SPARK_TYPES = {
    BOOLEAN: "boolean",
    INTEGER: "int",
    DOUBLE: "double",
    DATE: "date",
    TEXT: "string",
}

# Boolean literals accepted in delimited files.
BOOLEAN_LITERALS = ("T", "F", "TRUE", "FALSE", "True", "False", "true", "false")

CellPredicate = Callable[[Column], Column]

# The types that can be inferred from text, narrowest first.
_TYPE_PREDICATES: dict[str, CellPredicate] = {
    BOOLEAN: lambda cell: cell.isin(*BOOLEAN_LITERALS),
    INTEGER: lambda cell: cell.rlike(INTEGER_PATTERN)
    & cell.try_cast("double").between(-(2**31), 2**31 - 1),
    DOUBLE: lambda cell: cell.rlike(DECIMAL_PATTERN),
}


def _allow_missing(predicate: CellPredicate) -> CellPredicate:
    return lambda cell: cell.isNull() | cell.isin("", MISSING_TEXT) | predicate(cell)


def infer_column_type(all_match: Callable[[CellPredicate], Column]) -> Column:
    """Infer the narrowest type that fits all of a column's cells, ignoring missing and empty values.

    ``all_match`` checks a predicate against all of the column's cells, whether they are rows or array elements.
    """
    candidates = (
        when(all_match(_allow_missing(predicate)), name)
        for name, predicate in _TYPE_PREDICATES.items()
    )
    return coalesce(*candidates, lit(TEXT))


def type_mismatch_mask(cell: Column) -> Column:
    """Return a bitmask with a bit set for each type the cell rules out. Combine masks with ``bit_or``."""
    return sum(
        when(_allow_missing(predicate)(cell), 0).otherwise(2**bit)
        for bit, predicate in enumerate(_TYPE_PREDICATES.values())
    )


def type_despite(misfits: Column) -> Column:
    """Return the narrowest type not ruled out by a column's combined ``type_mismatch_mask``."""
    candidates = (
        when(misfits.bitwiseAND(2**bit) == 0, name)
        for bit, name in enumerate(_TYPE_PREDICATES)
    )
    return coalesce(*candidates, lit(TEXT))
