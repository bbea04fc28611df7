"""Session summaries and session-level checks of the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from splitframe.distributed.checkpoints import new_scratch_path
from splitframe.functions.labels import normalize_data_source
from splitframe.functions.text import null_as_empty
from splitframe.operators import log_quality, sessions
from splitframe.plans import event_log, summaries
from splitframe.queries.inputs import load, table_path
from splitframe.vocabulary import IMPUTED_USERS, REAL_USER, SIMULATED


def _log_and_manifest_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "event_log"), table_path(data_dir, "session_manifest")


def build_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one summary row per enrolled session."""
    output_path = new_scratch_path(spark, "summaries")
    return summaries.build_session_summary(
        spark, *_log_and_manifest_paths(data_dir), output_path
    ).table


def merge_session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the union of the rebuilt simulated summaries and the collected summaries."""
    output_dir = new_scratch_path(spark, "merged")
    return summaries.merge_session_summaries(
        spark,
        simulated_path=f"{output_dir}/simulated",
        real_path=table_path(data_dir, "collected_summaries"),
        output_path=f"{output_dir}/combined",
        rebuild_from=_log_and_manifest_paths(data_dir),
    ).table


def close_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the missing end of each unfinished session, for use in repairing the log."""
    return sessions.missing_session_ends(load(spark, data_dir, "event_log"))


def repaired_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full log with an end event appended for each unfinished session."""
    return sessions.close_sessions(load(spark, data_dir, "event_log"))


def latest_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently started session for each run."""
    return sessions.latest_sessions(load(spark, data_dir, "event_log"))


def audit_session_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logging rule violations for each session."""
    return log_quality.audit_sessions(load(spark, data_dir, "event_log"))


def conform_source_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log and summaries, keeping imputed and replayed sources separate, and count rows per label mapping."""
    output_dir = new_scratch_path(spark, "conformed")
    extra_sources = (IMPUTED_USERS, "replay")
    jobs = {
        "event_log": (event_log.append_events, SIMULATED),
        "collected_summaries": (summaries.append_session_summaries, REAL_USER),
    }
    reports = []
    for name, (append_fn, default_source) in jobs.items():
        df = load(spark, data_dir, name)
        append_fn(
            df,
            f"{output_dir}/{name}",
            default_source=default_source,
            extra_sources=extra_sources,
        )
        counts_df = df.groupBy(
            null_as_empty(col("data_source")).alias("stored_source")
        ).agg(count("*").alias("n_rows"))
        normalized_source = normalize_data_source(
            col("stored_source"), default_source, extra_sources
        ).alias("data_source")
        reports.append(
            counts_df.select(
                lit(name).alias("table_name"),
                "stored_source",
                normalized_source,
                "n_rows",
            )
        )
    return DataFrame.union(*reports)
