"""Jobs that analyze and publish experiment results for the simulated main run and for real users."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from splitframe.distributed.checkpoints import materialize
from splitframe.distributed.workers import run_concurrently
from splitframe.errors import InputError
from splitframe.functions.columns import column, columns_of_type
from splitframe.functions.numbers import to_number
from splitframe.functions.text import to_optional_flag, trimmed
from splitframe.operators import inference
from splitframe.operators.sessions import in_cohort
from splitframe.plans.summaries import merge_session_summaries
from splitframe.session import create_small_dataframe
from splitframe.sources.csv_tables import write_csv
from splitframe.sources.storage import Location
from splitframe.sources.tables import find_table
from splitframe.vocabulary import (
    ARMS,
    IMPUTED_USERS,
    MAIN_RUN,
    MEASURES,
    OUTCOMES,
    SIMULATED,
)

PUBLISHED_DECIMALS = 4


def round_for_publication(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Round all double columns, or only those in ``columns``, to ``PUBLISHED_DECIMALS`` places."""
    double_cols = columns_of_type(df, DoubleType, columns)
    return df.withColumns(
        {name: F.round(column(name), PUBLISHED_DECIMALS) for name in double_cols}
    )


def write_persona_breakdown(cohort: DataFrame, path: str) -> DataFrame:
    """Write sorted, rounded metrics by persona and variant to CSV, and return the unrounded metrics."""
    breakdown = materialize(inference.segment_means(cohort, ["persona", "variant"]))
    write_csv(round_for_publication(breakdown).orderBy("persona", "variant"), path)
    return breakdown


def _format_results_markdown(
    tests: Sequence[Row], run_label: str, cohort_size: int
) -> str:
    """Format the test results as a short Markdown report with per-arm means and p-values."""

    def format_number(value: float | None, decimals: int) -> str:
        return "n/a" if value is None else f"{value:.{decimals}f}"

    result_lines = (
        f"- {test.metric}: {format_number(test.mean_b, 2)} in arm B (n = {test.n_b}) against "
        f"{format_number(test.mean_a, 2)} in arm A (n = {test.n_a}); "
        f"{test.test_name}, p = {format_number(test.p_value, PUBLISHED_DECIMALS)}."
        for test in tests
    )
    return "\n".join(
        [
            "# Experiment results\n",
            f"The run '{run_label}' holds {cohort_size} scripted sessions.\n",
            *result_lines,
            "\nP-values are two-sided and not adjusted for testing several metrics. Scripted "
            "sessions reflect their script, so they are no evidence about real users.\n",
        ]
    )


def _publish_tests(
    cohort: DataFrame, output: Location, run_label: str, cohort_size: int
) -> DataFrame:
    """Write the test results, rate chart data and Markdown report from one collected row per metric."""
    comparison = inference.compare_arms(cohort).drop("ci_low", "ci_high")
    metric_rows = comparison.collect()
    tests = create_small_dataframe(output.spark, metric_rows, comparison.schema).select(
        "metric",
        "test_name",
        col("mean_a").alias("variant_a"),
        col("mean_b").alias("variant_b"),
        "difference_b_minus_a",
        "p_value",
        "statistic",
    )
    rates = [
        (test.metric, arm, rate)
        for test in metric_rows
        for arm, rate in zip(ARMS, (test.mean_a, test.mean_b))
        if test.metric in OUTCOMES
    ]
    rate_charts = create_small_dataframe(
        output.spark, rates, "metric string, variant string, rate double"
    )
    write_csv(round_for_publication(tests).coalesce(1), (output / "arm_tests").path)
    write_csv(rate_charts.coalesce(1), (output / "rate_charts").path)
    (output / "results.md").write_text(
        _format_results_markdown(metric_rows, run_label, cohort_size)
    )
    return tests


@dataclass(frozen=True)
class ExperimentResult:
    """Unrounded test results and the session count of the analyzed run."""

    tests: DataFrame
    cohort_size: int

    def report(self) -> dict[str, object]:
        tests = [row.asDict() for row in round_for_publication(self.tests).collect()]
        return {"cohort_size": self.cohort_size, "tests": tests}


def analyze_experiment(
    spark: SparkSession, input_dir: str, output_dir: str, run_label: str = MAIN_RUN
) -> ExperimentResult:
    """Compute and publish the A/B comparison for one simulated run from the raw event log.

    ``input_dir`` contains the tables event_log, session_manifest and optionally collected_summaries.
    The log is scanned once. All outputs are fully overwritten, so the job is safe to rerun after a failure.
    """
    output = Location(spark, output_dir)
    log_path, manifest_path, collected_path = (
        find_table(spark, input_dir, name)
        for name in ("event_log", "session_manifest", "collected_summaries")
    )
    merged = merge_session_summaries(
        spark,
        simulated_path=(output / "simulated_summaries").path,
        real_path=collected_path,
        output_path=(output / "combined_summaries").path,
        rebuild_from=(log_path, manifest_path),
    )
    cohort = merged.table.filter(in_cohort(SIMULATED, run_label))
    cohort_size = cohort.count()
    if not cohort_size:
        raise InputError(
            f"No scripted session has the run label {run_label!r}; nothing to analyse."
        )

    tests, _, _ = run_concurrently(
        spark,
        lambda: _publish_tests(cohort, output, run_label, cohort_size),
        lambda: write_csv(
            inference.metric_boxplots(cohort), (output / "box_plots").path
        ),
        lambda: write_persona_breakdown(cohort, (output / "persona_breakdown").path),
    )
    return ExperimentResult(tests, cohort_size)


def parse_reported_sessions(
    summaries: DataFrame, source: str = IMPUTED_USERS
) -> DataFrame:
    """Parse one source's manually recorded summaries into typed columns. Invalid values become null, not false."""
    raw_values = {
        name: trimmed(col(name).cast("string")) for name in OUTCOMES + MEASURES
    }
    return summaries.filter(
        in_cohort(source, run_label=None) & col("variant").isNotNull()
    ).select(
        "variant",
        *(to_optional_flag(raw_values[name]).alias(name) for name in OUTCOMES),
        *(to_number(raw_values[name]).alias(name) for name in MEASURES),
    )


def analyze_real_users(
    summaries: DataFrame, output_dir: str, source: str = IMPUTED_USERS
) -> DataFrame:
    """Compare the arms for real users and return the test results with 95% confidence intervals.

    Writes the test results, session counts per arm, a contingency table for each outcome flag and
    box plot statistics for the event count.
    """
    sessions = materialize(parse_reported_sessions(summaries, source))

    def publish(name: str, df: DataFrame) -> None:
        write_csv(df, f"{output_dir}/{name}")

    def publish_tests() -> DataFrame:
        tests = materialize(inference.compare_arms(sessions))
        publish("arm_tests", round_for_publication(tests))
        return tests

    return run_concurrently(
        summaries.sparkSession,
        publish_tests,
        lambda: publish(
            "sessions_per_arm",
            inference.segment_means(sessions, ["variant"], metrics=()),
        ),
        lambda: publish("outcome_tables", inference.outcome_contingency(sessions)),
        lambda: publish(
            "box_plots", inference.metric_boxplots(sessions, ["num_events"])
        ),
    )[0]
