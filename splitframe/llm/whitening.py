"""PCA whitening: project embeddings onto their principal components and scale each component to unit variance.

The transform is fitted in two passes over all rows. The first computes the mean, so the second can centre the
vectors before multiplying them and avoid precision loss from a large offset. Each task pre-aggregates its rows, so
only one matrix per task is shuffled, and the size of collected and broadcast data depends only on the dimension.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    desc,
    greatest,
    posexplode,
    sort_array,
    struct,
)

from splitframe.errors import InputError
from splitframe.functions.columns import require_columns
from splitframe.llm.arrays import to_list_array
from splitframe.llm.corpus import require_positive
from splitframe.llm.eigenpairs import leading_eigenpairs
from splitframe.session import parallelism

# At this dimension the covariance matrix takes 128 MB, which also bounds the size of the transform.
MAX_DIMENSION = 4096
# Components below this fraction of the first component's variance are treated as rounding noise.
_MIN_VARIANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """Count, sum and population covariance (divisor ``n``) of a set of vectors."""

    n: int
    totals: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.totals / max(self.n, 1)


@dataclass(frozen=True)
class Whitening:
    """Fitted transform: the input moments and unit-norm ``components`` as rows, by descending ``variances``."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def filter_finite_vectors(
    vectors: DataFrame, vector_col: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` (as doubles) for rows with an id and a non-empty, all-finite vector."""
    require_columns(vectors, ["vec_id", vector_col])
    vector = col(vector_col).cast("array<double>")
    # array_contains returns null if there is no match and the array has a null, so those rows are dropped too.
    is_finite = ~array_contains(vector, math.nan) & (
        greatest(array_max(vector), -array_min(vector)) < math.inf
    )
    valid_df = vectors.filter(col("vec_id").isNotNull() & is_finite)
    return valid_df.select(
        col("vec_id").cast("bigint").alias("vec_id"), vector.alias("embedding")
    )


def _to_matrix(batch: pa.RecordBatch, dimension: int) -> np.ndarray:
    return batch["embedding"].flatten().to_numpy().reshape(len(batch), dimension)


def _count_and_sum_vectors(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Return the count and element-wise sum of the vectors with the most common dimension."""
    entries = vectors.select(
        F.size("embedding").alias("dimension"),
        posexplode("embedding").alias("axis", "entry"),
    )
    axis_stats = entries.groupBy("dimension", "axis").agg(
        count("*").alias("n"), F.sum("entry").alias("total")
    )
    totals = sort_array(collect_list(struct("axis", "total")))["total"].alias("totals")
    most_common = (
        axis_stats.groupBy("dimension", "n")
        .agg(totals)
        .orderBy(desc("n"), "dimension")
        .first()
    )
    return (
        (most_common.n, np.array(most_common.totals))
        if most_common
        else (0, np.zeros(0))
    )


def _sum_centred_outer_products(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Sum the outer products of the centred vectors, each augmented with a trailing 1."""
    dimension, size = len(centre), len(centre) + 1

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            centred = np.column_stack(
                (_to_matrix(batch, dimension) - centre, np.ones(len(batch)))
            )
            products += centred.T @ centred
        for axis in range(size) if products[-1, -1] else ():
            yield pa.record_batch(
                {
                    "cell": axis * size + np.arange(axis + 1),
                    "product": products[axis, : axis + 1],
                }
            )

    embeddings = (
        vectors.filter(F.size("embedding") == dimension)
        .select("embedding")
        .coalesce(4 * parallelism(vectors))
    )
    cells, sums = (
        embeddings.mapInArrow(aggregate_partition, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    lower_triangle = np.bincount(
        cells.to_numpy(), sums.to_numpy(), size * size
    ).reshape(size, size)
    return lower_triangle + np.tril(lower_triangle, -1).T


def compute_moments(vectors: DataFrame, vector_col: str = "embedding") -> Moments:
    """Compute moments of the ``filter_finite_vectors`` rows with the most common dimension (smallest on ties)."""
    valid_df = filter_finite_vectors(vectors, vector_col)
    n, totals = _count_and_sum_vectors(valid_df)
    if not n:
        return Moments(0, totals, np.zeros((0, 0)))
    if len(totals) > MAX_DIMENSION:
        raise InputError(
            f"Vectors may have {MAX_DIMENSION} entries, not {len(totals)}."
        )
    products = _sum_centred_outer_products(valid_df, totals / n) / n
    # Correct for the residual mean of the centred vectors, which is the rounding error of the original mean.
    covariance = products[:-1, :-1] - np.outer(products[-1, :-1], products[-1, :-1])
    if not np.isfinite(covariance).all():
        raise InputError(
            "The vectors' entries are too large for their covariance to be a double."
        )
    return Moments(n, totals, covariance)


def fit_whitening(vectors: DataFrame, n_components: int = 32) -> Whitening:
    """Fit the leading principal components on all (``vec_id``, ``embedding``) rows.

    Rows without an id are excluded, as are vectors that are null or empty, contain a null or non-finite entry, or
    differ from the most common dimension. Duplicate rows are kept, and other columns are ignored. Components of
    equal variance form an arbitrary orthogonal basis of their eigenspace. Zero-variance directions cannot be
    whitened, so too few distinct vectors yield fewer components, and empty input yields none.
    """
    require_positive(n_components=n_components)
    moments = compute_moments(vectors)
    variances, components = leading_eigenpairs(moments.covariance, n_components)
    noise_floor = np.square(8 * np.spacing(moments.mean)).sum() * _MIN_VARIANCE
    above_noise = variances > max(_MIN_VARIANCE * variances.max(initial=0), noise_floor)
    return Whitening(moments, variances[above_noise], components[above_noise])


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """Return each row's ``vec_id``, ``embedding`` and ``whitened`` vector, which has one entry per component.

    Rows are filtered as in ``fit_whitening``, using the fitted dimension. No shuffle is required.
    """
    dimension = len(whitening.moments.mean)
    scaled_components = whitening.components.T / np.sqrt(whitening.variances)
    broadcast_transform = vectors.sparkSession.sparkContext.broadcast(
        (whitening.moments.mean, scaled_components)
    )

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, axes = broadcast_transform.value
        for batch in batches:
            projected = (_to_matrix(batch, dimension) - mean) @ axes
            offsets = axes.shape[1] * np.arange(len(batch) + 1)
            yield batch.append_column(
                "whitened", to_list_array(projected.ravel(), offsets)
            )

    valid_df = filter_finite_vectors(vectors).filter(F.size("embedding") == dimension)
    return valid_df.mapInArrow(
        project, "vec_id bigint, embedding array<double>, whitened array<double>"
    )


def identity_error(whitened_df: DataFrame) -> float:
    """Return the maximum absolute difference between the ``whitened`` covariance and the identity, or 0 if empty."""
    covariance = compute_moments(whitened_df, "whitened").covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
