"""Order-aware aggregates. Unlike window functions they combine map-side, so they tolerate key skew."""

from pyspark.sql import Column
from pyspark.sql.functions import count_if, max_by, min_by, when

from splitframe.functions.text import is_blank
from splitframe.vocabulary import MISSING_TEXT


def any_true(condition: Column) -> Column:
    """Return whether any row in the group matches the condition. Never null."""
    return count_if(condition) > 0


def first_where(value: Column, condition: Column, order_by: Column) -> Column:
    """Return the value from the earliest row matching the condition, even if that value is null."""
    return min_by(when(condition, value), when(condition, order_by))


def last_where(value: Column, condition: Column, order_by: Column) -> Column:
    """Return the value from the latest row matching the condition, even if that value is null."""
    return max_by(when(condition, value), when(condition, order_by))


def last_valid_label(text: Column, order_by: Column) -> Column:
    """Return the latest label that is not null, blank or ``NA``, untrimmed, or null if there is none."""
    return last_where(text, ~is_blank(text) & (text != MISSING_TEXT), order_by)
