"""A/B test inference: segment means, contingency tables and significance tests.

Each test needs only the count, mean and variance per arm. A single aggregation computes these
sufficient statistics for all metrics and segments, and the test results are derived from them.
"""

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from splitframe.functions.columns import column
from splitframe.functions.distributions import (
    chi_square_p_value,
    t_critical_value,
    t_p_value,
)
from splitframe.functions.numbers import clamp, finite_or_null, number, sample_variance
from splitframe.operators.charts import boxplot_stats
from splitframe.session import create_small_dataframe
from splitframe.vocabulary import ARMS, MEASURES, METRICS, OUTCOMES

# Values of the test_name output column.
PROPORTION_TEST = "Two-sample proportion test"
WELCH_TEST = "Welch t-test"


def is_valid_arm() -> Column:
    """Return whether a row's variant exactly matches one of the two arms."""
    return col("variant").isin(*ARMS)


def segment_means(
    sessions: DataFrame, by: Sequence[str], metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute the session count ``n`` and each metric's mean (a rate for booleans) per segment."""
    means = (avg(number(metric)).alias(metric) for metric in metrics)
    return sessions.groupBy(*map(column, by)).agg(count("*").alias("n"), *means)


def outcome_contingency(
    sessions: DataFrame, outcomes: Sequence[str] = OUTCOMES
) -> DataFrame:
    """Compute the false, true and null counts and the success rate per outcome and variant."""
    unpivoted = sessions.unpivot("variant", list(outcomes), "metric", "answer")
    outcome = col("answer")
    return (
        unpivoted.filter(col("variant").isNotNull())
        .groupBy("metric", "variant")
        .agg(
            count_if(~outcome).alias("n_no"),
            count_if(outcome).alias("n_yes"),
            count_if(outcome.isNull()).alias("n_unknown"),
            count(outcome).alias("n_total"),
            avg(outcome.cast("double")).alias("rate"),
        )
    )


def unpivot_metrics(sessions: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot metrics to (metric, variant, value) rows, keeping only valid arms and finite values."""
    metric_structs = (
        struct(
            lit(metric).alias("metric"),
            "variant",
            finite_or_null(number(metric)).alias("value"),
        )
        for metric in metrics
    )
    return (
        sessions.filter(is_valid_arm())
        .select(inline(array(*metric_structs)))
        .dropna(subset="value")
    )


def metric_boxplots(
    sessions: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute box plot statistics for each measure and arm."""
    return boxplot_stats(
        unpivot_metrics(sessions, measures), "value", ["metric", "variant"]
    )


def pooled_chi_square(
    n_a: Column, rate_a: Column, n_b: Column, rate_b: Column
) -> Column:
    """Return the two-proportion chi-square without continuity correction, or null if all outcomes are equal."""
    pooled_rate = try_divide(n_a * rate_a + n_b * rate_b, n_a + n_b)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * try_divide(n_a + n_b, n_a.cast("double") * n_b)
    )
    return try_divide((rate_a - rate_b) ** 2, variance)


def _arm_moments(
    sessions: DataFrame,
    by: Sequence[str],
    tests: Mapping[str, str],
    arms: Sequence[str],
) -> DataFrame:
    """Return one row per segment and metric with both arms' counts, means and sample variances."""

    def build_moments_struct(metric: str) -> Column:
        fields = [lit(metric).alias("metric"), lit(tests[metric]).alias("test_name")]
        for suffix, arm in zip("ab", arms, strict=True):
            value = when(col("variant") == arm, number(metric))
            variance = (
                sample_variance(value) if tests[metric] == WELCH_TEST else lit(None)
            )
            fields += [
                count(value).alias(f"n_{suffix}"),
                avg(value).alias(f"mean_{suffix}"),
                variance.cast("double").alias(f"variance_{suffix}"),
            ]
        return struct(*fields)

    segments = sessions.filter(col("variant").isin(*arms)).groupBy(*map(column, by))
    wide_df = segments.agg(array(*map(build_moments_struct, tests)).alias("metrics"))
    return wide_df.select(*map(column, by), inline("metrics"))


def _select_by_test(for_rates: Column | float, for_means: Column) -> Column:
    return when(col("test_name") == PROPORTION_TEST, for_rates).otherwise(for_means)


def _with_statistic(moments: DataFrame) -> DataFrame:
    """Add the difference, its standard error, the test statistic and its degrees of freedom."""

    def variance_of_mean(suffix: str) -> Column:
        mean = col(f"mean_{suffix}")
        return try_divide(
            _select_by_test(mean * (1 - mean), col(f"variance_{suffix}")),
            col(f"n_{suffix}"),
        )

    n_a, n_b, mean_a, mean_b = map(col, ("n_a", "n_b", "mean_a", "mean_b"))
    mean_var_a = variance_of_mean("a")
    mean_var_b = variance_of_mean("b")
    welch_t = try_divide(mean_a - mean_b, col("standard_error"))
    welch_dof = try_divide(
        (mean_var_a + mean_var_b) ** 2,
        try_divide(mean_var_a**2, n_a - 1) + try_divide(mean_var_b**2, n_b - 1),
    )
    return (
        moments.withColumns(
            {
                "difference_b_minus_a": mean_b - mean_a,
                "standard_error": sqrt(mean_var_a + mean_var_b),
            }
        )
        .withColumn(
            "statistic",
            finite_or_null(
                _select_by_test(pooled_chi_square(n_a, mean_a, n_b, mean_b), welch_t)
            ),
        )
        .withColumn(
            "df",
            when(
                col("statistic").isNotNull(),
                _select_by_test(1.0, finite_or_null(welch_dof)),
            ),
        )
    )


def compare_arms(
    sessions: DataFrame,
    by: Sequence[str] = (),
    rates: Sequence[str] = OUTCOMES,
    means: Sequence[str] = MEASURES,
    arms: Sequence[str] = ARMS,
    confidence: float = 0.95,
) -> DataFrame:
    """Test arm B against arm A on every metric, overall or within each segment of ``by``.

    ``rates`` use the pooled chi-square test and an unpooled normal confidence interval; ``means``
    use Welch's t-test and its interval. The difference and interval are B minus A, while t is by
    convention signed A minus B. P-values are two-sided and unadjusted. Nulls are skipped, and the
    result is null if an arm is empty or has no variance estimate, or if the standard error is zero.
    """
    tests = {
        **dict.fromkeys(rates, PROPORTION_TEST),
        **dict.fromkeys(means, WELCH_TEST),
    }
    statistic, dof = col("statistic"), col("df")
    critical_value = _select_by_test(
        NormalDist().inv_cdf((1 + confidence) / 2), t_critical_value(confidence, dof)
    )

    def confidence_bound(sign: int) -> Column:
        bound = col("difference_b_minus_a") + sign * col("margin")
        return _select_by_test(clamp(bound, -1.0, 1.0), bound)

    return (
        _with_statistic(_arm_moments(sessions, by, tests, arms))
        .withColumn(
            "p_value",
            _select_by_test(chi_square_p_value(statistic), t_p_value(statistic, dof)),
        )
        .withColumn(
            "margin",
            when(statistic.isNotNull(), critical_value * col("standard_error")),
        )
        .withColumns({"ci_low": confidence_bound(-1), "ci_high": confidence_bound(+1)})
        .drop("variance_a", "variance_b", "standard_error", "margin")
    )


def compare_cohorts(sessions: DataFrame, cohorts: Mapping[str, Column]) -> DataFrame:
    """Run ``compare_arms`` for each named cohort filter in a single scan. Cohorts may overlap."""
    memberships = array(*(when(condition, name) for name, condition in cohorts.items()))
    cohort_sessions = sessions.withColumn("cohort", explode(memberships)).dropna(
        subset="cohort"
    )
    # Placeholder rows with null metrics keep empty cohorts in the result without affecting the statistics.
    placeholders = create_small_dataframe(
        sessions.sparkSession,
        [(name, ARMS[0]) for name in cohorts],
        "cohort string, variant string",
    )
    return compare_arms(
        cohort_sessions.unionByName(placeholders, allowMissingColumns=True), ["cohort"]
    )
