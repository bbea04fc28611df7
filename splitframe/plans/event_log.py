"""Jobs that write and maintain the stored event log."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from splitframe import schemas
from splitframe.distributed.workers import run_concurrently
from splitframe.functions.draws import DEFAULT_SEED
from splitframe.operators.assignment import enroll_visits
from splitframe.operators.conform import (
    conform,
    conform_event_log,
    fill_nulls_with_empty,
    normalize_time_column,
)
from splitframe.operators.session_log import (
    derive_session_events,
    ended_session_summaries,
)
from splitframe.operators.sessions import (
    close_sessions,
    filter_manifest_runs,
    distinct_run_labels,
)
from splitframe.plans.summaries import summary_store
from splitframe.sources.formats import PARQUET, table_format
from splitframe.sources.log_store import LogStore, get_ordering_columns
from splitframe.sources.rewriting import keep_matching_rows
from splitframe.sources.source_store import has_delivery_partitions
from splitframe.sources.storage import Location
from splitframe.sources.tables import recover_replacement, read_table, replace_table
from splitframe.vocabulary import PUBLIC_RUN, SIMULATED


def log_store(
    spark: SparkSession, path: str, extra_sources: Sequence[str] = ()
) -> LogStore:
    """Return the append-only event log store at ``path``."""
    return LogStore(spark, path, schemas.EVENT_LOG, extra_sources)


def append_events(
    events: DataFrame,
    log_path: str,
    delivery: str | None = None,
    default_source: str = SIMULATED,
    extra_sources: Sequence[str] = (),
) -> None:
    """Append events by data source, migrating any existing log at the path. Null labels become empty strings.

    Events keep their sequence numbers if those are unused; otherwise they are numbered in order from the log's end.
    """
    conformed = conform_event_log(
        events, default_source, get_ordering_columns(events), extra_sources
    )
    new_events = fill_nulls_with_empty(
        conformed, "variant", "run_label", "event_value", "tab_name"
    )
    log_store(events.sparkSession, log_path, extra_sources).append(new_events, delivery)


@dataclass(frozen=True)
class LoggedSessions:
    """Events and session summaries appended by one ``write_session_log`` run."""

    events: DataFrame
    summaries: DataFrame

    def report(self) -> dict[str, object]:
        return {"events": self.events.count(), "ended_sessions": self.summaries.count()}


def write_session_log(
    visits: DataFrame,
    actions: DataFrame,
    log_path: str,
    summary_path: str,
    seed: int = DEFAULT_SEED,
    default_run_label: str = PUBLIC_RUN,
    delivery: str | None = None,
) -> LoggedSessions:
    """Enroll visits, then append their events to the log and their ended sessions to the summary table.

    New events continue the log's sequence numbers, ordered by session. Passing a ``delivery`` ID makes the
    write idempotent, so a failed run can be retried without duplicating or renumbering events.
    """
    spark = visits.sparkSession
    store = log_store(spark, log_path)
    store.open_for_appending()
    events = derive_session_events(
        enroll_visits(visits, seed, default_run_label), actions
    )
    summaries = ended_session_summaries(events)
    run_concurrently(
        spark,
        lambda: store.append_in_order(events, "event_no", delivery),
        lambda: summary_store(spark, summary_path).append(summaries, delivery),
    )
    return LoggedSessions(events, summaries)


def _rewrite_log(
    spark: SparkSession, path: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Overwrite a stored log with the output of ``transform`` and return it. No rows are lost if interrupted."""
    location = Location(spark, path)
    recover_replacement(location)
    log = read_table(spark, path, position="log_seq", infer_types=False)
    transformed = transform(log)
    if transformed is log:
        return log
    replace_table(transformed, path, table_format(location))
    return read_table(spark, path, infer_types=False)


def prune_event_log(
    spark: SparkSession, log_path: str, manifest_path: str
) -> DataFrame:
    """Delete events from runs that are not in the manifest. Safe to rerun after a failure.

    In a Parquet directory, only the affected files are rewritten; any other log is rewritten in full.
    A log with nothing to prune, or without a ``run_label`` column, is left untouched.
    """

    def prune(log: DataFrame) -> DataFrame:
        filtered_log = filter_manifest_runs(log, manifest)
        return (
            log
            if filtered_log is log or filtered_log.count() == log.count()
            else filtered_log
        )

    manifest = read_table(spark, manifest_path, infer_types=False)
    location = Location(spark, log_path)
    recover_replacement(location)
    # A streaming file sink tracks its files in _spark_metadata, so they cannot be replaced individually.
    if (
        table_format(location) != PARQUET
        or not location.is_folder()
        or (location / "_spark_metadata").exists()
    ):
        return _rewrite_log(spark, log_path, prune)
    if "run_label" in read_table(spark, log_path).columns:
        keep_matching_rows(
            location,
            distinct_run_labels(manifest),
            ["run_label"],
            log_store(spark, log_path).retire,
        )
    return read_table(spark, log_path)


def repair_event_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Backfill missing session end events. Safe to rerun after a failure.

    If the log has been migrated or appended to, the events are added as a new delivery. Otherwise it is rewritten.
    """

    def repair(log: DataFrame) -> DataFrame:
        normalized = normalize_time_column(log)
        extra_cols = [
            name for name in normalized.columns if name not in schemas.EVENT_LOG.names
        ]
        return close_sessions(conform(normalized, schemas.EVENT_LOG, keep=extra_cols))

    store = log_store(spark, log_path)
    location = Location(spark, log_path)
    recover_replacement(location)
    if not (has_delivery_partitions(location) or store.awaits_positions()):
        return _rewrite_log(spark, log_path, repair)
    last_log_seq = store.open_for_appending()
    store.append(
        close_sessions(store.read(), last_log_seq).filter(col("log_seq") > last_log_seq)
    )
    return read_table(spark, log_path)
