"""Queries for experiment results, breakdowns, models and health checks. P-values are rounded to four decimals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from splitframe.distributed.checkpoints import new_scratch_path
from splitframe.operators import bootstrap, inference, models, monitoring
from splitframe.operators.sessions import (
    combine_summaries,
    in_cohort,
    summarize_sessions,
)
from splitframe.plans import experiment
from splitframe.queries.inputs import load
from splitframe.vocabulary import MAIN_RUN, PUBLIC_RUN, REAL_USER, SIMULATED

_ARM_COLUMNS = ("metric", "n_a", "n_b", "mean_a", "mean_b", "statistic")


def _load_session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_sessions(
        load(spark, data_dir, "event_log"), load(spark, data_dir, "session_manifest")
    )


def main_run_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the main run's enrolled sessions, pushing the run filter down to both scans."""
    is_main_run = col("run_label") == MAIN_RUN
    log = load(spark, data_dir, "event_log")
    manifest = load(spark, data_dir, "session_manifest")
    return summarize_sessions(log.filter(is_main_run), manifest.filter(is_main_run))


def _round_p_values(tests: DataFrame) -> DataFrame:
    return experiment.round_for_publication(tests, ["p_value"])


def analyze_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the main run's analysis and return the A/B test results for the four metrics."""
    result = experiment.analyze_experiment(
        spark, data_dir, new_scratch_path(spark, "experiment")
    )
    return _round_p_values(result.tests)


def analyze_real_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the real-user analysis and return the test results with 95% confidence intervals."""
    summaries = load(spark, data_dir, "collected_summaries")
    tests = experiment.analyze_real_users(
        summaries, new_scratch_path(spark, "real-users")
    )
    return _round_p_values(
        tests.select(*_ARM_COLUMNS, "df", "p_value", "ci_low", "ci_high")
    )


def outcome_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yes, no and unknown values by outcome and variant for real users."""
    sessions = experiment.parse_reported_sessions(
        load(spark, data_dir, "collected_summaries")
    )
    return inference.outcome_contingency(sessions)


def variant_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session counts and metric means by run and arm."""
    return inference.segment_means(
        _load_session_summaries(spark, data_dir), ["run_label", "variant"]
    )


def persona_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the main run's metrics by persona and arm."""
    output_path = new_scratch_path(spark, "personas")
    return experiment.write_persona_breakdown(
        main_run_sessions(spark, data_dir), output_path
    )


def metric_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for duration and event count in each arm of the main run."""
    return inference.metric_boxplots(main_run_sessions(spark, data_dir))


def persona_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run A/B tests on the four metrics for each run and persona."""
    segment_columns = ["run_label", "persona"]
    tests = inference.compare_arms(
        _load_session_summaries(spark, data_dir), segment_columns
    )
    return _round_p_values(tests.select(*segment_columns, *_ARM_COLUMNS, "p_value"))


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run A/B tests on the four metrics for the simulated main run, real users and the pooled cohort."""
    collected_summaries = load(spark, data_dir, "collected_summaries")
    is_simulated = in_cohort(SIMULATED, MAIN_RUN)
    is_real_user = in_cohort(REAL_USER, run_label=None)
    tests = inference.compare_cohorts(
        combine_summaries(main_run_sessions(spark, data_dir), collected_summaries),
        {
            SIMULATED: is_simulated,
            REAL_USER: is_real_user,
            "pooled": is_simulated | is_real_user,
        },
    )
    return _round_p_values(tests.select("cohort", *_ARM_COLUMNS, "p_value"))


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap confidence intervals for the main run's two skewed metrics to cross-check the t-tests."""
    return bootstrap.bootstrap_intervals(main_run_sessions(spark, data_dir))


def completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted task completion probability by persona and arm in the main run."""
    return models.completion_model(main_run_sessions(spark, data_dir))


def adjusted_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arm B's effect on session duration in the main run, controlling for persona."""
    return models.adjusted_mean_model(
        main_run_sessions(spark, data_dir), "session_duration"
    )


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each run's randomly assigned sessions for sample ratio mismatch against an even split."""
    return _round_p_values(
        monitoring.sample_ratio_check(load(spark, data_dir, "event_log"))
    )


def workflow_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session counts and median time to reach each funnel step, by arm."""
    return monitoring.workflow_funnel(load(spark, data_dir, "event_log"))


def daily_cumulative_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cumulative test results for the primary outcome in production traffic."""
    tests = monitoring.daily_cumulative_test(load(spark, data_dir, "event_log"))
    return _round_p_values(
        tests.filter(col("run_label") == PUBLIC_RUN).drop("run_label")
    )


def approx_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active sessions by day and arm."""
    return monitoring.approx_daily_sessions(load(spark, data_dir, "event_log"))
