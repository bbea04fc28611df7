"""Percentile bootstrap confidence intervals for the difference in means between arms.

Resampling n sessions with replacement is equivalent to a multinomial draw over their distinct values,
so no rows are duplicated. Sampling is exact and runs in two stages: first the n draws of each resample
are allocated to hash buckets of the values, then each bucket allocates its draws to its own values
in parallel. Both the number of buckets and their size grow with the square root of the number of
distinct values, which keeps the work per task small in both stages.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    percentile,
    pmod,
    posexplode,
    sort_array,
    when,
    xxhash64,
)

from splitframe.distributed.checkpoints import materialize
from splitframe.distributed.quantiles import COUNT_COL, VALUE_COL, value_counts
from splitframe.distributed.workers import register_modules_by_value
from splitframe.functions.draws import DEFAULT_SEED, random_key
from splitframe.operators.inference import unpivot_metrics
from splitframe.session import parallelism, create_small_dataframe
from splitframe.vocabulary import ARMS, MEASURES

RESAMPLES = 2_000

# Minimum sample size per arm. Below this, a percentile interval is too narrow to report.
MIN_ARM_VALUES = 30

# The overhead of passing a bucket to Python is roughly the cost of sampling for this many values.
_VALUES_PER_BUCKET_COST = 64

_ARM_KEYS = ["metric", "variant"]
_BUCKET_KEYS = [*_ARM_KEYS, "bucket"]


def _draw_multinomial_counts(
    seed: int, n_draws: np.ndarray, weights: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each weight's multinomial counts, given the total ``n_draws`` of each resample."""
    rng = np.random.default_rng(int(seed) % 2**64)
    remaining_weight = weights.sum()
    for weight in weights:
        counts = rng.binomial(n_draws, weight / remaining_weight)
        yield counts
        n_draws = n_draws - counts
        remaining_weight = remaining_weight - weight


def _sample_bucket_counts(buckets: pd.DataFrame) -> pd.DataFrame:
    """Allocate each resample's n draws across the buckets of one arm."""
    buckets = buckets.sort_values("bucket")
    sizes = buckets["size"].to_numpy()
    counts = _draw_multinomial_counts(
        buckets["seed"].iloc[0],
        np.full(buckets["resamples"].iloc[0], sizes.sum()),
        sizes,
    )
    return buckets[_BUCKET_KEYS].assign(n=sizes.sum(), picks=list(counts))


def _sample_bucket_sums(values: pd.DataFrame, bucket: pd.DataFrame) -> pd.DataFrame:
    """Sample values from one bucket and return their sum for each resample."""
    values = values.sort_values(VALUE_COL)
    counts = _draw_multinomial_counts(
        bucket["seed"].iloc[0], bucket["picks"].iloc[0], values[COUNT_COL].to_numpy()
    )
    return bucket[[*_ARM_KEYS, "n"]].assign(
        sums=[sum(value * count for value, count in zip(values[VALUE_COL], counts))]
    )


def _resampled_means(counts: DataFrame, n_resamples: int, seed: int) -> DataFrame:
    """Compute the ``mean`` of each ``resample`` for each arm."""
    register_modules_by_value(__name__)
    n_buckets = 1 + math.isqrt(counts.count() // _VALUES_PER_BUCKET_COST)
    values = counts.withColumn("bucket", pmod(xxhash64(VALUE_COL), lit(n_buckets)))
    bucket_counts = (
        values.groupBy(*_BUCKET_KEYS)
        .agg(F.sum(COUNT_COL).alias("size"))
        .withColumns(
            {
                "resamples": lit(n_resamples),
                "seed": random_key(seed, "arm", *map(col, _ARM_KEYS)),
            }
        )
        .groupBy(*_ARM_KEYS)
        .applyInPandas(
            _sample_bucket_counts,
            "metric string, variant string, bucket bigint, n bigint, picks array<bigint>",
        )
        .withColumn("seed", random_key(seed, "bucket", *map(col, _BUCKET_KEYS)))
    )

    def group_by_bucket(df: DataFrame) -> GroupedData:
        # Sampling is CPU-bound, so the partition count must not depend on data size.
        return df.repartition(parallelism(df), *_BUCKET_KEYS).groupBy(*_BUCKET_KEYS)

    partial_sums = (
        group_by_bucket(values)
        .cogroup(group_by_bucket(materialize(bucket_counts)))
        .applyInPandas(
            _sample_bucket_sums,
            "metric string, variant string, n bigint, sums array<double>",
        )
        .select(*_ARM_KEYS, "n", posexplode("sums").alias("resample", "part"))
    )
    # Add the partial sums in sorted order so the interval is bitwise reproducible.
    total = aggregate(
        sort_array(collect_list("part")), lit(0.0), lambda acc, x: acc + x
    )
    return partial_sums.groupBy(*_ARM_KEYS, "n", "resample").agg(
        (total / col("n")).alias("mean")
    )


def _arm_value(arm: str, col_name: str) -> Column:
    return F.max(when(col("variant") == arm, col(col_name)))


def bootstrap_intervals(
    sessions: DataFrame,
    measures: Sequence[str] = MEASURES,
    n_resamples: int = RESAMPLES,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each measure's arm sizes, observed difference in means (B minus A) and bootstrap interval.

    Intervals are deterministic for a given seed and input values, regardless of partitioning.
    """
    arm_a, arm_b = ARMS
    difference = (_arm_value(arm_b, "mean") - _arm_value(arm_a, "mean")).alias(
        "difference_b_minus_a"
    )
    counts = value_counts(unpivot_metrics(sessions, measures), _ARM_KEYS, col("value"))

    arm_stats = counts.groupBy(*_ARM_KEYS).agg(
        F.sum(COUNT_COL).alias("n"),
        (F.sum(col(VALUE_COL) * col(COUNT_COL)) / F.sum(COUNT_COL)).alias("mean"),
    )
    observed_df = arm_stats.groupBy("metric").agg(
        _arm_value(arm_a, "n").alias("n_a"),
        _arm_value(arm_b, "n").alias("n_b"),
        difference,
    )

    resampled_df = _resampled_means(counts, n_resamples, seed).where(
        col("n") >= MIN_ARM_VALUES
    )
    intervals = (
        resampled_df.groupBy("metric", "resample")
        .agg(difference)
        .groupBy("metric")
        .agg(
            percentile("difference_b_minus_a", (1 - confidence) / 2).alias("ci_low"),
            percentile("difference_b_minus_a", (1 + confidence) / 2).alias("ci_high"),
        )
    )

    metrics = create_small_dataframe(
        sessions.sparkSession, [(name,) for name in measures], "metric string"
    )
    return (
        metrics.join(observed_df, "metric", "left")
        .join(intervals, "metric", "left")
        .fillna(0, ["n_a", "n_b"])
    )
