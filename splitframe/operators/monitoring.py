"""Monitor a running experiment: sample ratio mismatch, funnel, cumulative trend and daily traffic.

A session's arm, run and start time come from its first start event.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    try_divide,
    when,
)

from splitframe.distributed.checkpoints import materialize
from splitframe.distributed.quantiles import COUNT_COL, VALUE_COL, group_quantiles
from splitframe.functions.aggregates import any_true, first_where
from splitframe.functions.dates import seconds_between
from splitframe.functions.distributions import chi_square_p_value
from splitframe.functions.text import null_as_empty
from splitframe.operators.assignment import RANDOM_MODE
from splitframe.operators.inference import is_valid_arm, pooled_chi_square
from splitframe.operators.sessions import filter_identified_events, is_event
from splitframe.vocabulary import (
    ARMS,
    FIRST_KEY_ACTION,
    LANDING_VIEW,
    SESSION_START,
    TASK_COMPLETED,
    TASK_STEPS,
)

WORKFLOW_STEPS = (LANDING_VIEW, FIRST_KEY_ACTION, *TASK_STEPS, TASK_COMPLETED)

# 2^14 HyperLogLog registers give session counts a standard error of about 0.8%.
_SKETCH_BITS = 14


def _started_sessions(
    log: DataFrame, events: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return sessions that started in a valid arm, with ``agg_exprs`` computed over start events and ``events``."""
    # Encode the arm as a boolean, because aggregating strings makes Spark sort the log.
    start_cols = {
        "is_control": when(is_valid_arm(), col("variant") == ARMS[0]),
        "run_label": null_as_empty(col("run_label")),
        "started_at": col("logged_at"),
        "is_random": null_as_empty(col("event_value")).startswith(
            f"assignment_mode={RANDOM_MODE};"
        ),
    }
    start_aggs = (
        first_where(value, is_event(SESSION_START), col("log_seq")).alias(name)
        for name, value in start_cols.items()
    )
    filtered_log = filter_identified_events(log).filter(
        is_event(SESSION_START, *events)
    )
    sessions = (
        filtered_log.groupBy("session_id")
        .agg(*start_aggs, *agg_exprs)
        .dropna(subset="is_control")
    )
    return sessions.withColumn(
        "variant", when(col("is_control"), ARMS[0]).otherwise(ARMS[1])
    )


def sample_ratio_check(log: DataFrame) -> DataFrame:
    """Test whether each run's randomly assigned sessions split evenly, using a chi-square test.

    A small p-value indicates an assignment or logging bug, which would bias every other test.
    """
    n_a, n_b = col("n_a"), col("n_b")
    in_a, in_b = (col("is_random") & (col("variant") == arm) for arm in ARMS)
    run_counts = (
        _started_sessions(log, [])
        .groupBy("run_label")
        .agg(
            count_if(in_a).alias("n_a"),
            count_if(in_b).alias("n_b"),
            count_if(~col("is_random")).alias("n_other"),
        )
    )
    test_stats = run_counts.withColumn(
        "statistic", try_divide((n_a - n_b) ** 2, n_a + n_b)
    )
    return test_stats.withColumn("p_value", chi_square_p_value(col("statistic")))


def workflow_funnel(log: DataFrame, steps: Sequence[str] = WORKFLOW_STEPS) -> DataFrame:
    """Compute the number of sessions reaching each step and the median seconds to reach it, per arm."""
    first_times = array(
        *(F.min(when(is_event(step), col("logged_at"))) for step in steps)
    )
    sessions = _started_sessions(log, steps, first_times.alias("first_times"))
    step_times = sessions.select(
        "variant", "started_at", posexplode("first_times").alias("at", "time")
    )

    # Sessions that never reach a step are still counted, with a null elapsed time.
    elapsed_seconds = seconds_between(col("started_at"), col("time")).cast("double")
    step = get(lit(list(steps)), col("at"))
    keys = ["variant", "step"]
    grouped = step_times.groupBy(
        "variant", step.alias("step"), elapsed_seconds.alias(VALUE_COL)
    )
    counts = materialize(grouped.agg(count("*").alias(COUNT_COL)))

    reached = col(VALUE_COL).isNotNull()
    medians = group_quantiles(counts.filter(reached), keys, {"median_seconds": 0.5})
    totals = counts.groupBy(*keys).agg(
        F.sum(COUNT_COL).alias("n_sessions"),
        F.sum(when(reached, col(COUNT_COL)).otherwise(0)).alias("n_reached"),
    )
    reach_rates = totals.withColumn("reach_rate", col("n_reached") / col("n_sessions"))
    return reach_rates.join(medians.drop("n_values"), keys, "left")


def daily_cumulative_test(
    log: DataFrame, milestone: str = FIRST_KEY_ACTION
) -> DataFrame:
    """Test the difference in the arms' cumulative milestone rates, per run and session start date.

    P-values are not adjusted for repeated testing; use them as a trend, not a stopping rule.
    """
    sessions = _started_sessions(
        log, [milestone], any_true(is_event(milestone)).alias("reached")
    )
    arm_filters = {suffix: col("variant") == arm for suffix, arm in zip("ab", ARMS)}
    daily_counts = sessions.groupBy(
        "run_label", col("started_at").cast("date").alias("start_date")
    ).agg(
        *(
            count_if(in_arm).alias(f"started_{suffix}")
            for suffix, in_arm in arm_filters.items()
        ),
        *(
            count_if(in_arm & col("reached")).alias(f"reached_{suffix}")
            for suffix, in_arm in arm_filters.items()
        ),
    )

    # Each window partition holds only one row per calendar day.
    def cumulative_sum(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("run_label").orderBy("start_date"))

    totals = daily_counts.select(
        "run_label",
        "start_date",
        *(
            cumulative_sum(f"started_{suffix}").alias(f"n_{suffix}")
            for suffix in arm_filters
        ),
        *(
            try_divide(
                cumulative_sum(f"reached_{suffix}"), cumulative_sum(f"started_{suffix}")
            ).alias(f"rate_{suffix}")
            for suffix in arm_filters
        ),
    )
    statistic = pooled_chi_square(col("n_a"), col("rate_a"), col("n_b"), col("rate_b"))
    test_stats = totals.withColumn("statistic", statistic)
    return test_stats.withColumn("p_value", chi_square_p_value(col("statistic")))


def approx_daily_sessions(log: DataFrame) -> DataFrame:
    """Compute the event count and a HyperLogLog estimate of active sessions per day and arm."""
    day = col("logged_at").cast("date").alias("log_date")
    return (
        filter_identified_events(log)
        .filter(is_valid_arm())
        .groupBy(day, "variant")
        .agg(
            count("*").alias("n_events"),
            hll_sketch_estimate(hll_sketch_agg("session_id", _SKETCH_BITS)).alias(
                "sessions_estimate"
            ),
        )
    )
