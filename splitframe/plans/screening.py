"""Feature screening: add features in bulk and use pairwise correlations to find redundant ones."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from splitframe.errors import InputError
from splitframe.functions.columns import (
    FLOATING_TYPES,
    column,
    columns_of_type,
    data_columns,
    numeric_columns,
)
from splitframe.functions.names import sanitize_headers
from splitframe.functions.numbers import finite_or_null
from splitframe.operators.charts import correlation_matrix
from splitframe.operators.features import Feature, Log, Product, Ratio, Sqrt
from splitframe.plans.recipe import Engineered

REDUNDANT_CORRELATION = 0.95


def all_numeric_features(columns: Sequence[str]) -> list[Feature]:
    """Return log and square root features for each column, plus all pairwise ratios and products, including squares."""
    safe_names = dict(zip(columns, sanitize_headers(columns)))
    return [
        *(Log(f"log_{safe_names[x]}", x) for x in columns),
        *(Sqrt(f"sqrt_{safe_names[x]}", x) for x in columns),
        *(
            Product(f"{safe_names[x]}_times_{safe_names[y]}", x, y)
            for x, y in combinations_with_replacement(columns, 2)
        ),
        *(
            Ratio(f"{safe_names[x]}_per_{safe_names[y]}", x, y)
            for x, y in permutations(columns, 2)
        ),
    ]


def find_redundant_pairs(
    correlations: DataFrame, threshold: float = REDUNDANT_CORRELATION
) -> DataFrame:
    """Return the unique pairs of different columns whose absolute correlation is at least ``threshold``."""
    return correlations.filter(
        (col("column_x") < col("column_y")) & (F.abs("correlation") >= threshold)
    )


@dataclass(frozen=True)
class ScreenedFeatures:
    """The engineered table with its feature names, and the ``correlation_matrix`` of all its numeric columns."""

    engineered: Engineered
    correlations: DataFrame


def _split_dependency_layers(
    features: Iterable[Feature], existing_columns: Iterable[str]
) -> Iterator[list[Feature]]:
    """Split features into consecutive layers in which no feature reads a column that an earlier one may produce."""
    layer, resolved_columns = [], set(existing_columns)
    for feature in features:
        if not isinstance(feature, Feature):
            raise InputError(
                f"Screening only adds features, so it cannot apply {feature}."
            )
        inputs = {
            value
            for field, value in vars(feature).items()
            if field != "name" and isinstance(value, str)
        }
        if layer and not inputs <= resolved_columns:
            yield layer
            layer, resolved_columns = [], resolved_columns | inputs
        layer.append(feature)
        resolved_columns = {
            name for name in resolved_columns if not name.startswith(feature.safe_name)
        }
    yield layer


def _nullify_non_finite(
    df: DataFrame, subset: Sequence[str] | None = None
) -> DataFrame:
    return df.withColumns(
        {
            name: finite_or_null(column(name))
            for name in columns_of_type(df, FLOATING_TYPES, subset)
        }
    )


def screen_features(
    df: DataFrame,
    features: Iterable[Feature] | None = None,
    position: str | None = None,
) -> ScreenedFeatures:
    """Add ``features``, by default ``all_numeric_features`` of the table, and correlate every two numeric columns.

    NaN and infinite values, given or computed, become null. Features that do not build on each other are added in
    one projection, so the plan stays flat however many there are.
    """
    if features is None:
        features = all_numeric_features(numeric_columns(df, data_columns(df, position)))
    wide_df, added_columns = _nullify_non_finite(df), {}
    for layer in _split_dependency_layers(features, df.columns):
        columns = {
            name: expr
            for feature in layer
            for name, expr in feature.columns_for(wide_df).items()
        }
        wide_df, added_columns = (
            _nullify_non_finite(wide_df.withColumns(columns), list(columns)),
            added_columns | columns,
        )
    return ScreenedFeatures(
        Engineered(wide_df, tuple(added_columns)), correlation_matrix(wide_df, position)
    )
