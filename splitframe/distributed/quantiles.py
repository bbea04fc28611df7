"""Exact quantiles for data too large for a single task.

Spark's ``percentile`` collects all distinct values of a group in one task. This module counts each
distinct value first, assigns it a rank range with a distributed running sum, and keeps only the values
at the target ranks. Quantiles are interpolated linearly at sorted position (n - 1) * p.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    percentile_approx,
    struct,
    when,
)

from splitframe.distributed.checkpoints import materialize
from splitframe.distributed.running import (
    group_total,
    running_sum,
    with_running_aggregates,
)
from splitframe.distributed.skew import probe
from splitframe.distributed.stacking import column_stats, stack_columns
from splitframe.functions.columns import column
from splitframe.functions.logic import any_of
from splitframe.functions.numbers import double_array, nan_as_null, number
from splitframe.session import MIN_HOT_ROWS

VALUE_COL = "__value"
COUNT_COL = "__copies"
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
_GRID_STEPS = 1_000
_GRID = [step / _GRID_STEPS for step in range(_GRID_STEPS + 1)]

# An inclusive range of values.
Bracket = tuple[float, float]
_UNBOUNDED_BRACKET = (-math.inf, math.inf)


def value_counts(
    df: DataFrame, keys: Sequence[str], value: Column, weight: Column | None = None
) -> DataFrame:
    """Return each group's distinct non-null values in ``VALUE_COL`` and their counts in ``COUNT_COL``.

    ``weight`` is the number of rows each input row represents. The result is materialized.
    """
    row_weight = lit(1) if weight is None else weight
    grouped = df.filter(value.isNotNull()).groupBy(
        *map(column, keys), value.alias(VALUE_COL)
    )
    return materialize(grouped.agg(F.sum(row_weight).alias(COUNT_COL)))


def _quantile_neighbours(
    counts: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``n_values`` and, per level, a struct of the two values bounding the quantile."""
    ranked_df = with_running_aggregates(
        counts,
        keys,
        VALUE_COL,
        {
            "__through": running_sum(col(COUNT_COL)),
            "__total": group_total(col(COUNT_COL)),
        },
        may_be_hot=counts.count() >= MIN_HOT_ROWS.of(counts),
    )

    def is_neighbour(level: float) -> Column:
        position = (col("__total") - 1) * level
        first_rank = col("__through") - col(COUNT_COL)
        return (first_rank <= ceil(position)) & (col("__through") > floor(position))

    def aggregate_neighbours(level: float) -> Column:
        value = when(is_neighbour(level), col(VALUE_COL))
        return struct(F.min(value).alias("below"), F.max(value).alias("above"))

    neighbours_df = ranked_df.filter(any_of(map(is_neighbour, levels.values())))
    return neighbours_df.groupBy(*map(column, keys)).agg(
        F.max("__total").alias("n_values"),
        *(aggregate_neighbours(level).alias(name) for name, level in levels.items()),
    )


def _interpolate(name: str, level: float) -> Column:
    lower = col(name)["below"]
    upper = col(name)["above"]
    fraction = ((col("n_values") - 1) * level) % 1
    return when(lower == upper, lower).otherwise(
        nan_as_null((1 - fraction) * lower + fraction * upper)
    )


def group_quantiles(
    counts: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles from ``value_counts``: one row per group, with ``n_values`` and a column per named level."""
    quantiles = {name: _interpolate(name, level) for name, level in levels.items()}
    return _quantile_neighbours(counts, keys, levels).withColumns(quantiles)


def sketch_columns(
    df: DataFrame, columns: Sequence[str], levels: Iterable[float]
) -> DataFrame:
    """Return counts, min/max and an ``estimates`` array of approximate quantiles for each ``column_name``."""
    return column_stats(
        df,
        {name: number(name) for name in columns},
        sketching=True,
        n_values=count("value"),
        min_value=F.min("value"),
        max_value=F.max("value"),
        estimates=percentile_approx("value", double_array(levels), SKETCH_ACCURACY),
    )


def grid_sketch(value: Column) -> Column:
    """Return an aggregate expression for the approximate quantile grid used by ``quantile_brackets``."""
    return percentile_approx(value, double_array(_GRID), SKETCH_ACCURACY)


def quantile_brackets(
    n_probed: int, estimates: Sequence[float], levels: Iterable[float]
) -> list[Bracket]:
    """Use a sample's sketch to find, for each level, a range that contains the quantile with high probability."""
    # Five standard errors of a sample rank, plus one step for the grid resolution.
    margin = math.ceil(2.5 / math.sqrt(n_probed) * _GRID_STEPS) + 1
    edges = [-math.inf, *estimates[1:-1], math.inf]
    steps = (round(level * _GRID_STEPS) for level in sorted(levels))
    return [
        (edges[max(step - margin, 0)], edges[min(step + margin, _GRID_STEPS)])
        for step in steps
    ]


def _estimate_brackets(
    df: DataFrame, columns: Sequence[str], levels: Sequence[float]
) -> dict[str, list[Bracket]]:
    """Estimate quantile brackets from a sample, omitting columns with no sampled values."""
    sketches = (
        sketch_columns(probe(df), columns, _GRID).filter("n_values > 0").collect()
    )
    return {
        sketch.column_name: quantile_brackets(sketch.n_values, sketch.estimates, levels)
        for sketch in sketches
    }


def _all_within(values: Iterable[float], brackets: Sequence[Bracket]) -> bool:
    return all(any(low <= value <= high for low, high in brackets) for value in values)


def _collapse_outside_brackets(brackets: Sequence[Sequence[Bracket]]) -> Column:
    """Replace stacked values outside their column's ascending brackets with one placeholder per gap.

    Only the count of values between brackets matters. Collapsing them preserves ranks and lets
    map-side aggregation combine nearly all values before the shuffle.
    """
    value = col("value")
    index = col("column_index")
    result = when(value.isNotNull(), math.inf)
    for level_brackets in reversed(list(zip(*brackets))):
        lows, highs = zip(*level_brackets)
        placeholders = [math.nextafter(low, -math.inf) for low in lows]
        low, high, placeholder = (
            double_array(per_column)[index]
            for per_column in (lows, highs, placeholders)
        )
        result = (
            when(value < low, placeholder).when(value <= high, value).otherwise(result)
        )
    return result


def _exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[float],
    weight: Column,
    estimated_brackets: Mapping[str, list[Bracket]],
) -> dict[str, list[float | None]]:
    brackets = [
        estimated_brackets.get(name, [_UNBOUNDED_BRACKET] * len(levels))
        for name in columns
    ]
    named_levels = {f"level_{index}": level for index, level in enumerate(levels)}
    values = stack_columns(df, map(number, columns), weight.alias("copies"))
    counts = value_counts(
        values, ["column_index"], _collapse_outside_brackets(brackets), col("copies")
    )
    quantiles_df = _quantile_neighbours(counts, ["column_index"], named_levels).select(
        "column_index",
        array(*named_levels).alias("neighbours"),
        array(
            *(_interpolate(name, level) for name, level in named_levels.items())
        ).alias("quantiles"),
    )

    results = {name: [None] * len(levels) for name in columns}
    retry_columns = []
    for index, neighbours, quantiles in quantiles_df.collect():
        results[columns[index]] = quantiles
        if not _all_within(chain(*neighbours), brackets[index]):
            retry_columns.append(columns[index])
    return (
        results | _exact_quantiles(df, retry_columns, levels, weight, {})
        if retry_columns
        else results
    )


def values_at_ranks(
    df: DataFrame,
    ranks: Mapping[str, Sequence[int]],
    estimated_brackets: Mapping[str, list[Bracket]],
) -> dict[str, dict[int, float]]:
    """Return the values at each column's zero-based ranks, retrying a column without brackets if they miss a rank."""
    if not ranks:
        return {}
    columns = list(ranks)
    brackets = [
        sorted(set(estimated_brackets.get(name, [_UNBOUNDED_BRACKET])))
        for name in columns
    ]
    max_brackets = max(map(len, brackets))
    padded = [
        col_brackets + col_brackets[-1:] * (max_brackets - len(col_brackets))
        for col_brackets in brackets
    ]
    counts = value_counts(
        stack_columns(df, map(number, columns)),
        ["column_index"],
        _collapse_outside_brackets(padded),
    )
    is_large = counts.count() >= MIN_HOT_ROWS.of(counts)
    ranked_df = with_running_aggregates(
        counts,
        ["column_index"],
        VALUE_COL,
        {"through": running_sum(col(COUNT_COL))},
        is_large,
    )
    target_ranks = array(*map(double_array, ranks.values()))[col("column_index")]
    matched_ranks = F.filter(
        target_ranks,
        lambda rank: rank.between(col("through") - col(COUNT_COL), col("through") - 1),
    )

    results = {name: {} for name in columns}
    for index, rank, value in ranked_df.select(
        "column_index", explode(matched_ranks), VALUE_COL
    ).collect():
        results[columns[index]][int(rank)] = value
    retry_columns = [
        name
        for name, col_brackets in zip(columns, brackets)
        if not _all_within(results[name].values(), col_brackets)
    ]
    return results | values_at_ranks(
        df, {name: ranks[name] for name in retry_columns}, {}
    )


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[float],
    approximate: bool = False,
) -> dict[str, list[float | None]]:
    """Compute quantiles of entire numeric columns. A column with no values yields None at every level.

    A sample is used to bracket each quantile so that only nearby values are shuffled. If a result
    falls outside the brackets, that column is recomputed without them, so results are always exact.
    Set ``approximate`` to use a single-pass sketch instead.
    """
    if not columns:
        return {}
    if not approximate:
        return _exact_quantiles(
            df, columns, levels, lit(1), _estimate_brackets(df, columns, levels)
        )
    estimates = dict(
        sketch_columns(df, columns, levels).select("column_name", "estimates").collect()
    )
    return {name: estimates[name] or [None] * len(levels) for name in columns}


def weighted_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[float], weight_col: str
) -> dict[str, list[float | None]]:
    """Compute exact ``column_quantiles`` using ``weight_col`` as each row's frequency weight."""
    return _exact_quantiles(df, columns, levels, column(weight_col), {})
