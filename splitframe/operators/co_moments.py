"""Pairwise-complete correlation for hundreds of columns, using mergeable co-moment matrices.

A few matrix products reduce each batch to the count, means and centred sums of every column pair, over the rows
where both are non-null. Each task merges its batches (Chan, Golub and LeVeque, 1979) and Spark merges the partial
results, so the number of rows emitted and shuffled depends on the column and task counts, not on the input row count.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, sqrt, try_divide, when

from splitframe.distributed.workers import register_modules_by_value
from splitframe.functions.numbers import clamp, finite_or_null
from splitframe.session import parallelism

# Squaring larger values, or summing many such squares, can overflow a double.
_MAX_VALUE = 1e140
# Guard against catastrophic cancellation: re-centre a pair on its own values if less of its sum of squares remains.
_MIN_RETAINED_FRACTION = 1e-4


def _centre_columns(
    values: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return column means and deviations for the values selected by ``mask``. Constant columns have zero deviations."""
    reference_values = np.take_along_axis(values, mask.argmax(axis=0)[None], axis=0)
    offsets = np.where(mask, values - reference_values, 0)
    mean_offsets = offsets.sum(axis=0) / mask.sum(axis=0)
    return reference_values[0] + mean_offsets, np.where(mask, offsets - mean_offsets, 0)


@dataclass(frozen=True)
class CoMoments:
    """Square co-moment matrices whose entry (i, j) covers the rows where columns i and j are both non-null.

    ``mean`` and ``spread`` (the sum of squared deviations) describe column i. ``product`` is the sum of
    cross-products of both columns' deviations. ``spread`` is exactly 0 if the column is constant on those rows.
    """

    n: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    product: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "CoMoments":
        """Compute a batch's moments, treating NaN as missing. ``spread`` is NaN for pairs with an infinite value."""
        is_present = ~np.isnan(values)
        is_in_range = np.abs(values) < _MAX_VALUE
        sorted_values = np.sort(np.where(is_in_range, values, np.nan), axis=0)
        medians = np.nan_to_num(
            np.take_along_axis(
                sorted_values, is_in_range.sum(axis=0)[None] // 2, axis=0
            )
        )
        values = np.where(is_in_range, values, medians)

        shifted = values - medians
        presence = is_present.astype(np.float64)
        n = presence.T @ presence
        sums = shifted.T @ presence
        sum_squares = np.square(shifted).T @ presence
        offsets = sums / np.maximum(n, 1)
        mean = medians.T + offsets
        spread = sum_squares - sums * offsets
        product = shifted.T @ shifted - sums * offsets.T

        is_imprecise = spread < _MIN_RETAINED_FRACTION * sum_squares
        for i in np.flatnonzero(is_imprecise.any(axis=1)):
            rows = np.flatnonzero(is_present[:, i])
            cols = np.flatnonzero(is_imprecise[i])
            pair_mask = is_present[np.ix_(rows, cols)]
            mean[i, cols], deviations_i = _centre_columns(
                np.broadcast_to(values[rows, i, None], pair_mask.shape), pair_mask
            )
            _, deviations_j = _centre_columns(values[np.ix_(rows, cols)], pair_mask)
            spread[i, cols] = np.square(deviations_i).sum(axis=0)
            product[i, cols] = product[cols, i] = (deviations_i * deviations_j).sum(
                axis=0
            )
        if (is_out_of_range := is_present & ~is_in_range).any():
            spread[is_out_of_range.T @ presence > 0] = np.nan
        return cls(n, mean, spread, product)

    def merged(self, other: "CoMoments") -> "CoMoments":
        """Return the combined moments of both sets of rows."""
        n = self.n + other.n
        weight = other.n / np.maximum(n, 1)
        delta = other.mean - self.mean
        return CoMoments(
            n,
            np.where(self.n > 0, self.mean + delta * weight, other.mean),
            self.spread + other.spread + self.n * weight * delta * delta,
            self.product + other.product + self.n * weight * delta * delta.T,
        )

    def triangle(self) -> pa.RecordBatch:
        """Return the lower triangle, with one row per pair where j <= i."""
        i, j = np.tril_indices(len(self.n))
        column_moments = {
            f"{name}_i": getattr(self, name)[i, j] for name in ("mean", "spread")
        }
        column_moments |= {
            f"{name}_j": getattr(self, name)[j, i] for name in ("mean", "spread")
        }
        return pa.record_batch(
            {
                "i": i,
                "j": j,
                "n": self.n[i, j],
                **column_moments,
                "product": self.product[i, j],
            }
        )


def _compute_partition_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments = (
        CoMoments.of(np.reshape(batch[0].flatten(), (len(batch), -1)))
        for batch in filter(len, batches)
    )
    for first in moments:
        yield reduce(CoMoments.merged, moments, first).triangle()


def correlate_by_matrices(df: DataFrame) -> DataFrame:
    """Compute ``n_pairs`` and ``correlation`` for each index pair ``j <= i`` in a column of equal-length double arrays."""
    register_modules_by_value(__name__)
    moment_cols = ("n", "mean_i", "spread_i", "mean_j", "spread_j", "product")
    schema = ", ".join(
        ["i bigint, j bigint", *(f"{name} double" for name in moment_cols)]
    )
    partial_df = df.coalesce(4 * parallelism(df)).mapInArrow(
        _compute_partition_moments, schema
    )
    n = col("n")

    def over_pair(aggregate: Column) -> Column:
        return aggregate.over(Window.partitionBy("i", "j"))

    # Subtract one task's mean from all task means first, so that equal means introduce no rounding error.
    means = {name: col(name) for name in ("mean_i", "mean_j")}
    reference_means = {name: over_pair(max_by(mean, n)) for name, mean in means.items()}
    partial_df = partial_df.withColumns(
        {
            name: when(n > 0, mean) - reference_means[name]
            for name, mean in means.items()
        }
    )
    global_means = {
        name: try_divide(over_pair(F.sum(n * mean)), over_pair(F.sum(n)))
        for name, mean in means.items()
    }
    partial_df = partial_df.withColumns(
        {name: mean - global_means[name] for name, mean in means.items()}
    )

    def merge_moment(
        moment_col: str, left_mean_col: str, right_mean_col: str
    ) -> Column:
        return F.sum(col(moment_col) + n * col(left_mean_col) * col(right_mean_col))

    norms = (
        sqrt(
            finite_or_null(
                merge_moment(f"spread_{side}", f"mean_{side}", f"mean_{side}")
            )
        )
        for side in "ij"
    )
    pearson = reduce(try_divide, norms, merge_moment("product", "mean_i", "mean_j"))
    return partial_df.groupBy("i", "j").agg(
        F.sum(n).cast("bigint").alias("n_pairs"),
        clamp(finite_or_null(pearson), -1.0, 1.0).alias("correlation"),
    )
