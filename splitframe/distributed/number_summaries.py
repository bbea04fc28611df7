"""Exact numeric column statistics that can be updated after imputation and scaling without a rescan.

Imputation adds repeats of a single value and scaling preserves sort order. The updated moments can
therefore be derived from the original ones, and any quantile from the values at a few predetermined ranks.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, rand, var_pop, when

from splitframe.distributed.quantiles import (
    quantile_brackets,
    grid_sketch,
    values_at_ranks,
)
from splitframe.distributed.stacking import column_stats
from splitframe.functions.numbers import nan_as_null, number
from splitframe.session import PROBE_FRACTION

# With more than 128 sketches in a task, Spark falls back from hash-based to sort-based aggregation.
_COLUMNS_PER_SCAN = 100


def _bounding_ranks(level: float, n_values: int) -> tuple[int, int]:
    position = (n_values - 1) * level
    return math.floor(position), math.ceil(position)


@dataclass(frozen=True)
class NumberSummary:
    """Counts, moments, min/max and selected order statistics of a numeric column.

    ``squares`` is the sum of squared deviations from the mean. ``ranked`` maps zero-based ranks to values.
    """

    n_rows: int
    n_values: int
    mean: float | None
    squares: float | None
    low: float | None
    high: float | None
    ranked: Mapping[int, float] = field(default_factory=dict)

    @property
    def n_gaps(self) -> int:
        return self.n_rows - self.n_values

    @property
    def span(self) -> float:
        return self.high - self.low if self.n_values else 0.0

    @property
    def deviation(self) -> float:
        """Sample standard deviation: 0 with fewer than two distinct values, else non-finite if any is infinite."""
        return (
            0.0
            if self.low == self.high
            else math.sqrt(self.squares / (self.n_values - 1))
        )

    def quantile(self, level: float) -> float | None:
        """Return the interpolated quantile at a level passed to ``summarize_numbers``; None if there are no values."""
        if not self.n_values:
            return None
        lower, upper = (
            self.ranked[rank] for rank in _bounding_ranks(level, self.n_values)
        )
        fraction = (self.n_values - 1) * level % 1
        value = lower if lower == upper else (1 - fraction) * lower + fraction * upper
        return None if math.isnan(value) else value

    def filled(self, fill_value: float) -> "NumberSummary":
        """Return the summary after imputing all missing values with ``fill_value``."""
        n_rows = self.n_rows
        n_values = self.n_values
        n_missing = self.n_gaps
        if not n_missing:
            return self

        # Values below the fill value keep their rank; values above it shift up by ``n_missing`` ranks.
        ranked = {
            rank: min(max(fill_value, self.ranked[rank - n_missing]), value)
            for rank, value in self.ranked.items()
            if rank - n_missing in self.ranked
        }
        if not n_values:
            return NumberSummary(
                n_rows, n_rows, fill_value, 0.0, fill_value, fill_value, ranked
            )
        mean = math.nan if self.mean is None else self.mean
        mean_delta = (fill_value - mean) * (n_missing / n_rows)
        squares = self.squares + mean_delta * (fill_value - mean) * n_values
        return NumberSummary(
            n_rows,
            n_rows,
            mean + mean_delta,
            squares,
            min(self.low, fill_value),
            max(self.high, fill_value),
            ranked,
        )


def _compute_moments_and_sketches(
    df: DataFrame, columns: Sequence[str], with_sketch: bool
) -> list[Row]:
    """Compute each column's moments over all rows and, optionally, a quantile sketch over a sample."""
    value = col("value")[0] if with_sketch else col("value")
    sampled_value = col("value")[1]
    stats = {
        "n_values": count(value),
        "mean": nan_as_null(avg(value)),
        "squares": var_pop(value) * count(value),
        "low": F.min(value),
        "high": F.max(value),
    }
    if with_sketch:
        stats |= {
            "n_probed": count(sampled_value),
            "estimates": grid_sketch(sampled_value),
        }
        df = df.withColumn("__probed", rand(0) < PROBE_FRACTION.of(df))

    def value_expr(name: str) -> Column:
        return (
            array(number(name), when(col("__probed"), number(name)))
            if with_sketch
            else number(name)
        )

    batches = (
        {name: value_expr(name) for name in batch}
        for batch in batched(columns, _COLUMNS_PER_SCAN)
    )
    return reduce(
        DataFrame.union,
        (column_stats(df, exprs, with_sketch, **stats) for exprs in batches),
    ).collect()


def summarize_numbers(
    df: DataFrame,
    levels: Mapping[str, Collection[float]],
    levels_after_fill: Mapping[str, Collection[float]],
) -> dict[str, NumberSummary]:
    """Summarize the columns in either mapping using two scans, or one if no quantiles are requested.

    ``levels`` lists the quantile levels each summary must support, and ``levels_after_fill`` those
    it must support after calling ``filled``.
    """
    columns = list({**levels, **levels_after_fill})
    if not columns:
        return {}
    summaries, target_ranks, brackets = {}, {}, {}
    for row in _compute_moments_and_sketches(
        df, columns, any(levels.values()) or any(levels_after_fill.values())
    ):
        name, n_missing = row.column_name, row.n_rows - row.n_values
        ranks = {
            rank
            for level in levels_after_fill.get(name, ())
            for rank in _bounding_ranks(level, row.n_rows)
        }
        ranks |= {rank - n_missing for rank in ranks}
        ranks |= {
            rank
            for level in levels.get(name, ())
            for rank in _bounding_ranks(level, row.n_values)
        }
        out_of_range = {
            rank: math.copysign(math.inf, rank)
            for rank in ranks
            if not 0 <= rank < row.n_values
        }
        summaries[name] = NumberSummary(
            row.n_rows,
            row.n_values,
            row.mean,
            row.squares,
            row.low,
            row.high,
            out_of_range,
        )
        if valid_ranks := sorted(ranks - out_of_range.keys()):
            target_ranks[name] = valid_ranks
            if row.n_probed:
                brackets[name] = quantile_brackets(
                    row.n_probed,
                    row.estimates,
                    [rank / row.n_values for rank in valid_ranks],
                )

    for name, values_by_rank in values_at_ranks(df, target_ranks, brackets).items():
        summaries[name] = replace(
            summaries[name], ranked={**summaries[name].ranked, **values_by_rank}
        )
    return summaries
