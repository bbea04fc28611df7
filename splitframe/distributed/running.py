"""Skew-resistant running aggregates over ordered groups.

A standard window sorts each group in a single task. This module range-partitions hot groups into
slices by the order column and aggregates each slice to one row. These partial aggregates give each
slice a carry value from the other slices, prepended to its window as an extra row. The data is shuffled once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, last, lit, when

from splitframe.distributed.skew import find_hot_keys, probe
from splitframe.functions.aggregates import last_where
from splitframe.functions.columns import column
from splitframe.functions.numbers import double_array
from splitframe.session import parallelism

_SLICE_COL = "__slice"
_IS_CARRY_COL = "__is_carry"
_MAX_SLICES = 8_192


@dataclass(frozen=True)
class RunningAggregate:
    """A sum or last non-null value over a window frame from the start of the group to a row offset."""

    value: Column
    adds: bool
    last_row: int

    def over(self, value: Column, window: WindowSpec, frame_end: int) -> Column:
        agg_expr = F.sum(value) if self.adds else last(value, ignorenulls=True)
        return agg_expr.over(window.rowsBetween(Window.unboundedPreceding, frame_end))

    def of_slice(self, value: Column, order_col: Column) -> Column:
        return (
            F.sum(value)
            if self.adds
            else last_where(value, value.isNotNull(), order_col)
        )

    def of_other_slices(self, value: Column, slice_window: WindowSpec) -> Column:
        if self.last_row == Window.unboundedFollowing:
            return self.over(value, slice_window, self.last_row) - coalesce(
                value, lit(0)
            )
        return self.over(value, slice_window, -1)


def running_sum(value: Column) -> RunningAggregate:
    """Sum an integer value up to and including the current row."""
    return RunningAggregate(value, adds=True, last_row=Window.currentRow)


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Count rows matching ``condition`` (all rows by default), up to and including the current row."""
    return running_sum(lit(1) if condition is None else when(condition, 1).otherwise(0))


def group_total(value: Column) -> RunningAggregate:
    """Sum an integer value over the whole group."""
    return RunningAggregate(value, adds=True, last_row=Window.unboundedFollowing)


def latest(value: Column) -> RunningAggregate:
    """Select the last non-null value up to and including the current row."""
    return RunningAggregate(value, adds=False, last_row=Window.currentRow)


def previous(value: Column) -> RunningAggregate:
    """Select the last non-null value before the current row."""
    return RunningAggregate(value, adds=False, last_row=-1)


def _plan_slices(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> tuple[Column | None, list[float]]:
    """Return a predicate for rows with hot keys, and their ``order_col`` quantiles to use as slice boundaries."""
    sample_df = probe(df.select(*map(column, keys), column(order_col))).persist()
    try:
        hot_keys = find_hot_keys(sample_df, keys)
        if hot_keys is None:
            return None, []
        n_slices = min(4 * parallelism(df), _MAX_SLICES)
        positions = sample_df.filter(hot_keys.is_hot).select(
            column(order_col).alias("position")
        )
        return hot_keys.is_hot, positions.approxQuantile(
            "position", [n / n_slices for n in range(1, n_slices)], 0.25 / n_slices
        )
    finally:
        sample_df.unpersist()


def _with_slice(
    df: DataFrame, is_hot: Column, order_col: str, boundaries: Sequence[float]
) -> DataFrame:
    """Assign hot-key rows a slice index by binary search over ``boundaries``. All other rows get slice 0."""
    boundary_array = double_array(boundaries)
    sliced_df = df.withColumns(
        {"__hot_order": when(is_hot, column(order_col)), _SLICE_COL: lit(0)}
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate = col(_SLICE_COL) + 2**bit
        reaches_boundary = get(boundary_array, candidate - 1) <= col("__hot_order")
        sliced_df = sliced_df.withColumn(
            _SLICE_COL, when(reaches_boundary, candidate).otherwise(col(_SLICE_COL))
        )
    return sliced_df.drop("__hot_order")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    aggregates: Mapping[str, RunningAggregate],
    may_be_hot: bool = True,
    drop_copies: bool = False,
) -> DataFrame:
    """Add or replace columns with running aggregates per group of ``keys``.

    ``order_col`` must be numeric, non-null and unique within a group. Hot-key detection rescans the
    input, so materialize it first if it is expensive to compute, or pass ``may_be_hot=False`` if it
    is known to be small. ``drop_copies`` deduplicates identical rows within the same shuffle.
    """
    group_cols = [column(key) for key in keys]
    inputs = {
        f"__input_{index}": spec for index, spec in enumerate(aggregates.values())
    }
    input_df = df.withColumns({name: spec.value for name, spec in inputs.items()})
    input_df = input_df.withColumn(_IS_CARRY_COL, lit(False))

    is_hot, boundaries = _plan_slices(df, keys, order_col) if may_be_hot else (None, [])
    if is_hot is not None:
        input_df = _with_slice(input_df, is_hot, order_col, boundaries)
        slice_window = Window.partitionBy(*group_cols).orderBy(_SLICE_COL)
        group_cols.append(col(_SLICE_COL))
        hot_df = (
            input_df.filter(is_hot).distinct()
            if drop_copies
            else input_df.filter(is_hot)
        )
        partials_df = hot_df.groupBy(*group_cols).agg(
            *(
                spec.of_slice(col(name), column(order_col)).alias(name)
                for name, spec in inputs.items()
            )
        )
        carry_df = partials_df.withColumns(
            {
                name: spec.of_other_slices(col(name), slice_window)
                for name, spec in inputs.items()
            }
        ).withColumn(_IS_CARRY_COL, lit(True))
        input_df = input_df.unionByName(carry_df, allowMissingColumns=True)

    if drop_copies:
        input_df = input_df.repartition(*group_cols).distinct()
    # A carry row has a null order value, so it sorts first in its slice.
    window = Window.partitionBy(*group_cols).orderBy(
        column(order_col).asc_nulls_first()
    )
    output_exprs = {
        output_col: spec.over(col(name), window, spec.last_row)
        for output_col, (name, spec) in zip(aggregates, inputs.items())
    }
    return (
        input_df.withColumns(output_exprs)
        .filter(~col(_IS_CARRY_COL))
        .drop(_SLICE_COL, _IS_CARRY_COL, *inputs)
    )
