"""Reproducible random assignment of units to experiment arms and labels."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    map_from_arrays,
    when,
)

from splitframe.distributed.ranks import with_rank
from splitframe.functions.columns import column
from splitframe.functions.draws import (
    DEFAULT_SEED,
    make_session_id,
    random_key,
    require_valid_weights,
    uniform,
    weighted_label,
)
from splitframe.functions.urls import query_param
from splitframe.vocabulary import ARMS, PERSONA_WEIGHTS, PUBLIC_RUN

# Assignment modes: uniform random assignment, or an override in the URL query string.
RANDOM_MODE = "random"
OVERRIDE_MODE = "query_override"


def enroll_visits(
    visits: DataFrame, seed: int = DEFAULT_SEED, default_run_label: str = PUBLIC_RUN
) -> DataFrame:
    """Add each visit's session id, arm and run label.

    The ``variant`` URL parameter overrides the assignment if it names an arm in upper or lower case; other
    visits are assigned uniformly at random. The ``run_label`` parameter sets the run label.
    """
    visit_id = col("visit_id")
    query = col("url_search")
    arm_aliases = {alias: arm for arm in ARMS for alias in (arm, arm.lower())}
    arm_lookup = map_from_arrays(
        lit(list(arm_aliases)), lit(list(arm_aliases.values()))
    )
    random_arm = weighted_label(
        uniform(seed, "variant", visit_id), dict.fromkeys(ARMS, 1)
    )
    forced_arm = col("forced_variant")
    return visits.withColumn(
        "forced_variant", arm_lookup[query_param(query, "variant")]
    ).withColumns(
        {
            "session_id": make_session_id(col("opened_at"), visit_id, seed),
            "assignment_mode": when(forced_arm.isNull(), RANDOM_MODE).otherwise(
                OVERRIDE_MODE
            ),
            "variant": coalesce(forced_arm, random_arm),
            "run_label": coalesce(
                query_param(query, "run_label"), lit(default_run_label)
            ),
        }
    )


def assign_weighted(
    df: DataFrame,
    unit_col: str,
    weights: Mapping[str, float] = PERSONA_WEIGHTS,
    output: str = "persona",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample a label independently for each unit. A unit's label depends only on its id and the seed."""
    return df.withColumn(
        output, weighted_label(uniform(seed, "label", column(unit_col)), weights)
    )


def _to_integer_weights(weights: Mapping[str, float]) -> list[int]:
    """Scale the weights to integers in the same proportions, so remainders can be compared exactly."""
    fractions = [
        Fraction(weight).limit_denominator(10**6) for weight in weights.values()
    ]
    scale = math.lcm(*(fraction.denominator for fraction in fractions))
    return [int(fraction * scale) for fraction in fractions]


def _allocate_quotas(size: Column, weights: Mapping[str, float]) -> list[Column]:
    """Compute each label's quota using the largest remainder method, breaking ties by label order."""
    int_weights = _to_integer_weights(weights)
    total_weight = lit(sum(int_weights))
    base_quotas = [
        call_function("div", size * weight, total_weight) for weight in int_weights
    ]
    remainders = [size * weight % total_weight for weight in int_weights]
    n_unallocated = size - sum(base_quotas)

    def rank_remainder(index: int) -> Column:
        remainder = remainders[index]
        comparisons = (
            other >= remainder if i < index else other > remainder
            for i, other in enumerate(remainders)
        )
        return sum(ranks_higher.cast("int") for ranks_higher in comparisons)

    return [
        quota + (rank_remainder(i) < n_unallocated).cast("int")
        for i, quota in enumerate(base_quotas)
    ]


def assign_balanced(
    df: DataFrame,
    unit_col: str,
    strata: Sequence[str],
    weights: Mapping[str, float] = PERSONA_WEIGHTS,
    output: str = "persona",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly assign labels to the distinct units in each stratum using exact quotas.

    Returns the unit, its stratum, ``stratum_size`` and the label.
    """
    require_valid_weights(weights)
    key_cols = [column(name) for name in (unit_col, *strata)]
    units = (
        df.select(*key_cols)
        .distinct()
        .withColumn("__lot", random_key(seed, "quota", *key_cols))
    )
    ranked_df = with_rank(
        units, strata, ["__lot", unit_col], "__turn", group_size="stratum_size"
    )
    cumulative_quota, label_cases = lit(0), []
    for label, quota in zip(weights, _allocate_quotas(col("stratum_size"), weights)):
        cumulative_quota += quota
        label_cases.append(when(col("__turn") <= cumulative_quota, label))
    return ranked_df.select(
        *key_cols, "stratum_size", coalesce(*label_cases).alias(output)
    )
