"""DuckDB reference SQL for the experiment queries.

P-values are computed by integrating the densities with Simpson's rule, independently of the library's method.
"""

from splitframe.queries.common_sql import (
    boxplot_stats_sql,
    for_each_column,
    flag,
    number,
    trim_sql,
)
from splitframe.queries.sessions_sql import (
    BUILD_SESSION_SUMMARY,
    MERGE_SESSION_SUMMARIES,
)

_FLAGS = ("first_key_action_taken", "task_completed")
_MEASURES = ("session_duration", "num_events")
_METRIC_AGGREGATES = (
    f"count(*) AS n, {for_each_column('avg(@::DOUBLE) AS @', _FLAGS + _MEASURES)}"
)
_MAIN_RUN = f"SELECT * FROM ({BUILD_SESSION_SUMMARY}) WHERE run_label = 'full'"


def _integral_sql(integrand: str, upper: str) -> str:
    """Build SQL that integrates from 0 to ``upper``, with ``@`` as the integration variable."""
    sample_expr = integrand.replace("@", f"(i * {upper} / 2000)")
    return f"{upper} / 6000 * list_sum([if(i % 2000 = 0, 1, 2 + 2 * (i % 2)) * {sample_expr} FOR i IN range(2001)])"


def _chi_square_tail_sql(statistic: str) -> str:
    return f"1 - sqrt(2 / pi()) * {_integral_sql('exp(-@ * @ / 2)', f'sqrt(abs({statistic}))')}"


def _t_tail_sql(angle: str) -> str:
    """Build SQL for the two-sided tail probability of t = sqrt(df) * tan(angle)."""
    scale = "2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi())"
    return f"1 - {scale} * {_integral_sql('pow(cos(@), df - 1)', angle)}"


def _unpivot_metrics_sql(sessions_query: str, metrics: tuple[str, ...]) -> str:
    metric_structs = for_each_column(
        "struct_pack(metric := '@', value := @::DOUBLE)", metrics
    )
    return f"SELECT *, unnest([{metric_structs}], recursive := true) FROM ({sessions_query})"


def _arm_tests_sql(sessions_query: str, segment_keys: str = "") -> str:
    """Build SQL that runs a proportion test or Welch's t-test for each metric.

    ``segment_keys`` lists additional grouping columns, each followed by a comma.
    """
    moments_template = """count(value) FILTER (variant = upper('@')) AS n_@,
        avg(value) FILTER (variant = upper('@')) AS mean_@,
        var_samp(value) FILTER (variant = upper('@')) / n_@ AS noise_@"""
    return f"""
SELECT *, round(abs(CASE WHEN is_rate THEN {_chi_square_tail_sql("statistic")}
    ELSE {_t_tail_sql("atan(abs(statistic) / sqrt(df))")} END), 4) AS p_value
FROM (
    SELECT *,
        CASE WHEN is_rate THEN (mean_a - mean_b) ^ 2 / nullif(pooled * (1 - pooled) * (1 / n_a + 1 / n_b), 0)
            ELSE (mean_a - mean_b) / nullif(sqrt(noise_a + noise_b), 0) END AS statistic,
        CASE WHEN statistic IS NULL THEN NULL WHEN is_rate THEN 1
            ELSE (noise_a + noise_b) ^ 2 / (noise_a ^ 2 / (n_a - 1) + noise_b ^ 2 / (n_b - 1)) END AS df
    FROM (
        SELECT {segment_keys} metric, metric IN {_FLAGS} AS is_rate, avg(value) AS pooled, {for_each_column(moments_template, "ab")}
        FROM ({_unpivot_metrics_sql(sessions_query, _FLAGS + _MEASURES)})
        WHERE variant IN ('A', 'B') GROUP BY {segment_keys} metric
    )
)"""


ANALYZE_EXPERIMENT = f"""
SELECT metric, if(is_rate, 'Two-sample proportion test', 'Welch t-test') AS test_name,
    mean_a AS variant_a, mean_b AS variant_b, mean_b - mean_a AS difference_b_minus_a, p_value, statistic
FROM ({_arm_tests_sql(_MAIN_RUN)})"""

_PARSED_FLAG = f"CASE WHEN {flag('@')} THEN 1 WHEN lower({trim_sql('@')}) IN ('false', '0', 'no') THEN 0 END AS @"
_REAL_USERS = f"""
SELECT variant, {for_each_column(_PARSED_FLAG, _FLAGS)}, {for_each_column(number(trim_sql("@")) + " AS @", _MEASURES)}
FROM collected_summaries WHERE data_source = 'real_imputed_users' AND variant IS NOT NULL"""

ANALYZE_REAL_USERS = f"""
WITH RECURSIVE tests AS MATERIALIZED ({_arm_tests_sql(_REAL_USERS)}),
bisection AS (
    SELECT metric, df, pi() / 4 AS angle, pi() / 8 AS step FROM tests
    UNION ALL
    SELECT metric, df, angle + if({_t_tail_sql("angle")} > 0.05, step, -step), step / 2
    FROM bisection WHERE step > 1e-15
),
margins AS (
    SELECT tests.*, mean_b - mean_a AS difference,
        CASE WHEN is_rate
            THEN 1.959963984540054 * sqrt(mean_a * (1 - mean_a) / n_a + mean_b * (1 - mean_b) / n_b)
            ELSE sqrt(tests.df) * tan(angle) * sqrt(noise_a + noise_b) END AS margin
    FROM tests JOIN bisection USING (metric) WHERE step <= 1e-15
)
SELECT metric, n_a, n_b, mean_a, mean_b, statistic, df, p_value,
    if(statistic IS NULL, NULL, greatest(difference - margin, if(is_rate, -1, NULL))) AS ci_low,
    if(statistic IS NULL, NULL, least(difference + margin, if(is_rate, 1, NULL))) AS ci_high
FROM margins"""

OUTCOME_CONTINGENCY = f"""
SELECT metric, variant, count(*) FILTER (value = 0) AS n_no, count(*) FILTER (value = 1) AS n_yes,
    count(*) - count(value) AS n_unknown, count(value) AS n_total, avg(value) AS rate
FROM ({_unpivot_metrics_sql(_REAL_USERS, _FLAGS)}) GROUP BY metric, variant"""

VARIANT_METRICS = f"SELECT run_label, variant, {_METRIC_AGGREGATES} FROM ({BUILD_SESSION_SUMMARY}) GROUP BY 1, 2"

PERSONA_BREAKDOWN = (
    f"SELECT persona, variant, {_METRIC_AGGREGATES} FROM ({_MAIN_RUN}) GROUP BY 1, 2"
)

METRIC_BOXPLOTS = boxplot_stats_sql(
    _unpivot_metrics_sql(f"{_MAIN_RUN} AND variant IN ('A', 'B')", _MEASURES),
    ("metric", "variant"),
)

PERSONA_TESTS = f"""
SELECT run_label, persona, metric, n_a, n_b, mean_a, mean_b, statistic, p_value
FROM ({_arm_tests_sql(BUILD_SESSION_SUMMARY, "run_label, persona,")})"""

_COHORTS = f"""
SELECT *, unnest([data_source, 'pooled']) AS cohort FROM ({MERGE_SESSION_SUMMARIES})
WHERE data_source = 'real_user' OR run_label = 'full'"""

COMPARE_SOURCES = f"""
SELECT cohort, metric, n_a, n_b, mean_a, mean_b, statistic, p_value FROM ({_arm_tests_sql(_COHORTS, "cohort,")})"""

_SESSION_STARTS = """
SELECT * FROM event_log WHERE session_id <> '' AND event_name = 'session_start'
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY log_seq) = 1 AND variant IN ('A', 'B')"""

SAMPLE_RATIO_CHECK = f"""
SELECT *, round(abs({_chi_square_tail_sql("statistic")}), 4) AS p_value
FROM (
    SELECT coalesce(run_label, '') AS run_label,
        count(*) FILTER (variant = 'A' AND starts_with(event_value, 'assignment_mode=random;')) AS n_a,
        count(*) FILTER (variant = 'B' AND starts_with(event_value, 'assignment_mode=random;')) AS n_b,
        count(*) - n_a - n_b AS n_other, (n_a - n_b) ^ 2 / nullif(n_a + n_b, 0) AS statistic
    FROM ({_SESSION_STARTS}) GROUP BY 1
)"""

WORKFLOW_FUNNEL = f"""
SELECT variant, step, count(*) AS n_sessions, count(reached_at) AS n_reached,
    count(reached_at) / count(*) AS reach_rate,
    median((epoch_us(reached_at) - epoch_us(logged_at)) / 1e6) AS median_seconds
FROM (
    SELECT *, unnest(['landing_view', 'first_key_action', 'cleaning_applied',
        'feature_engineering_applied', 'eda_generated', 'task_completed']) AS step
    FROM ({_SESSION_STARTS})
)
LEFT JOIN (
    SELECT session_id, event_name AS step, min(logged_at) AS reached_at FROM event_log GROUP BY 1, 2
) USING (session_id, step)
GROUP BY variant, step"""

_CUMULATIVE_AGGREGATES = """(sum(count(*) FILTER (variant = upper('@'))) OVER so_far)::BIGINT AS n_@,
    sum(count(*) FILTER (variant = upper('@') AND reached)) OVER so_far AS reached_@"""

DAILY_CUMULATIVE_TEST = f"""
WITH sessions AS (
    SELECT variant, logged_at::DATE AS start_date,
        session_id IN (SELECT session_id FROM event_log WHERE event_name = 'first_key_action') AS reached
    FROM ({_SESSION_STARTS}) WHERE run_label = 'production'
),
totals AS (
    SELECT start_date, {for_each_column(_CUMULATIVE_AGGREGATES, "ab")}
    FROM sessions GROUP BY start_date WINDOW so_far AS (ORDER BY start_date)
),
tests AS (
    SELECT start_date, n_a, n_b, reached_a / nullif(n_a, 0) AS rate_a, reached_b / nullif(n_b, 0) AS rate_b,
        (reached_a + reached_b) / (n_a + n_b) AS pooled,
        (rate_a - rate_b) ^ 2 / nullif(pooled * (1 - pooled) * (1 / n_a + 1 / n_b), 0) AS statistic
    FROM totals
)
SELECT * EXCLUDE (pooled), round(abs({_chi_square_tail_sql("statistic")}), 4) AS p_value FROM tests"""
