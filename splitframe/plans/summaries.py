"""Jobs that build, merge and append the session summary tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from splitframe import schemas
from splitframe.distributed.checkpoints import materialize
from splitframe.operators.conform import conform_session_summary, fill_nulls_with_empty
from splitframe.operators.sessions import combine_summaries, summarize_sessions
from splitframe.sources.csv_tables import write_csv
from splitframe.sources.source_store import SourceStore
from splitframe.sources.tables import read_or_empty, read_table
from splitframe.vocabulary import REAL_USER


@dataclass(frozen=True)
class WrittenSummaries:
    """A summary table written by a job, and its row count."""

    table: DataFrame
    n_rows: int

    def report(self) -> dict[str, object]:
        return {"rows": self.n_rows}


@dataclass(frozen=True)
class MergedSummaries(WrittenSummaries):
    """The combined analysis table and its number of simulated sessions."""

    n_simulated: int

    def report(self) -> dict[str, object]:
        return {
            "combined_rows": self.n_rows,
            "simulated_rows": self.n_simulated,
            "real_user_rows": self.n_rows - self.n_simulated,
        }


def write_summaries(summaries: DataFrame, path: str) -> WrittenSummaries:
    """Overwrite a summary table as CSV, materializing it first so later use does not recompute it."""
    materialized_df = materialize(summaries)
    return WrittenSummaries(materialized_df, write_csv(materialized_df, path))


def build_session_summary(
    spark: SparkSession, log_path: str, manifest_path: str, output_path: str
) -> WrittenSummaries:
    """Aggregate the event log to one row per enrolled session and overwrite the summary table."""
    event_log = read_table(spark, log_path, position="log_seq", infer_types=False)
    manifest = read_table(spark, manifest_path, infer_types=False)
    return write_summaries(summarize_sessions(event_log, manifest), output_path)


def merge_session_summaries(
    spark: SparkSession,
    simulated_path: str,
    real_path: str,
    output_path: str,
    rebuild_from: tuple[str, str] | None = None,
) -> MergedSummaries:
    """Overwrite the analysis table with the union of the simulated and real-user summaries.

    If ``rebuild_from`` is set to ``(log_path, manifest_path)``, the simulated summaries are rebuilt
    first; otherwise the existing ones are reused. A missing summary table is treated as empty.
    """
    if rebuild_from:
        simulated = build_session_summary(spark, *rebuild_from, simulated_path)
    else:
        existing_df = read_or_empty(spark, simulated_path, schemas.SESSION_SUMMARY)
        simulated = WrittenSummaries(existing_df, existing_df.count())
    combined = combine_summaries(
        simulated.table, read_or_empty(spark, real_path, schemas.SESSION_SUMMARY)
    )
    return MergedSummaries(combined, write_csv(combined, output_path), simulated.n_rows)


def summary_store(
    spark: SparkSession, path: str, extra_sources: Sequence[str] = ()
) -> SourceStore:
    """Return the append-only summary store at ``path``."""
    return SourceStore(spark, path, schemas.SESSION_SUMMARY, extra_sources)


def append_session_summaries(
    arriving: DataFrame,
    store_path: str,
    delivery: str | None = None,
    default_source: str = REAL_USER,
    extra_sources: Sequence[str] = (),
) -> None:
    """Append incoming summaries to the table for their source, using ``default_source`` for untagged rows."""
    conformed = conform_session_summary(
        arriving, default_source, extra_sources=extra_sources
    )
    summaries = fill_nulls_with_empty(conformed, "session_id", "variant", "run_label")
    summary_store(arriving.sparkSession, store_path, extra_sources).append(
        summaries, delivery
    )
