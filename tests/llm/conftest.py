"""Fixtures for the corpus operators."""

import random
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus two that require quoting.
_CONFLICTING_COLUMNS = (
    "score",
    "count",
    "block",
    "kept",
    "carried",
    "root",
    "place",
    "rank",
    "spans",
    "weight",
    "n_bytes",
    "segment",
    "section",
    "fields",
    "head",
    "gram",
    "position",
    "ids",
    "c0",
    "a.b",
    "odd `name`",
)


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def cluttered(table) -> Callable[..., DataFrame]:
    """Like ``table``, but with multiple partitions and extra columns that test for name collisions."""

    def build(schema, rows) -> DataFrame:
        return (
            table(schema, rows)
            .repartition(3)
            .select("*", *(lit(name).alias(name) for name in _CONFLICTING_COLUMNS))
        )

    return build
