"""Helpers for combining any number of boolean conditions."""

import operator
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit


def _tree_reduce(
    combine: Callable[[Column, Column], Column], terms: Sequence[Column]
) -> Column:
    # A linear chain over thousands of columns would be deep enough to overflow the analyzer's stack.
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return combine(
        _tree_reduce(combine, terms[:middle]), _tree_reduce(combine, terms[middle:])
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are no conditions."""
    return _tree_reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are no conditions."""
    return _tree_reduce(operator.or_, list(conditions) or [lit(False)])
