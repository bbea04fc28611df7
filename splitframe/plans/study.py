"""Manage a study's event log, manifest and session summaries in a single directory."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    max_by,
    monotonically_increasing_id,
    zeroifnull,
)

from splitframe import schemas
from splitframe.distributed.checkpoints import materialize
from splitframe.distributed.skew import lookup_join
from splitframe.distributed.workers import run_concurrently
from splitframe.errors import InputError
from splitframe.functions.text import null_as_empty
from splitframe.operators.conform import fill_nulls_with_empty
from splitframe.plans.event_log import append_events, log_store, prune_event_log
from splitframe.plans.manifest import (
    append_manifest_rows,
    read_manifest,
    reset_manifest,
)
from splitframe.plans.migration import (
    EVENT_LOG,
    MANIFEST,
    SESSION_SUMMARY,
    MigrationResult,
    migrate_legacy_files,
)
from splitframe.plans.summaries import (
    append_session_summaries,
    build_session_summary,
    summary_store,
)
from splitframe.session import create_small_dataframe
from splitframe.sources.csv_tables import write_csv
from splitframe.sources.log_store import read_events
from splitframe.sources.storage import Location
from splitframe.sources.tables import read_table
from splitframe.streaming.event_log import (
    ingest_event_log,
    read_new_events,
    read_ingested_events,
)
from splitframe.streaming.runner import StreamConfig, read_stream


def run_report(event_log: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return session, outcome and event counts from the summaries, plus log row counts, per run and variant."""
    keys = ["run_label", "variant"]
    summary_counts = (
        fill_nulls_with_empty(summaries, *keys)
        .filter(col("run_label") != "")
        .groupBy(*keys)
        .agg(
            count("*").alias("n_sessions"),
            count_if("first_key_action_taken").alias("n_first_key_action"),
            count_if("task_completed").alias("n_completed"),
            F.sum("num_events").alias("n_session_events"),
        )
    )
    log_counts = (
        fill_nulls_with_empty(event_log, *keys)
        .groupBy(*keys)
        .agg(count("*").alias("n_log_events"))
    )
    return summary_counts.join(log_counts, keys, "full").fillna(0)


def session_report(
    manifest: DataFrame, summaries: DataFrame, event_log: DataFrame, consumed: DataFrame
) -> DataFrame:
    """Return each store's row count, the ``consumed`` event count and the last event name, per session and run."""
    keys = ["session_id", "run_label"]
    # Dictionary-encode the event names, because aggregating strings would sort the whole log.
    event_codes = materialize(
        event_log.select("event_name")
        .distinct()
        .withColumn("code", monotonically_increasing_id())
    )
    encoded_log = lookup_join(
        event_log.select(*keys, "log_seq", "event_name"), event_codes, ["event_name"]
    )
    tables = {
        "n_enrolments": manifest,
        "n_summaries": summaries,
        "n_log_events": encoded_log,
        "n_read": consumed,
    }
    last_event = max_by("code", "log_seq").alias("code")
    counts = (
        fill_nulls_with_empty(df, *keys)
        .groupBy(*keys)
        .agg(count("*").alias(name), *[last_event] * (df is encoded_log))
        for name, df in tables.items()
    )
    totals = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), counts)
        .groupBy(*keys)
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in tables),
            F.max("code").alias("code"),
        )
    )
    last_event_name = null_as_empty(col("event_name")).alias("last_event_name")
    return lookup_join(totals, event_codes, ["code"]).select(
        *keys, *tables, last_event_name
    )


@dataclass(frozen=True)
class Study:
    """A study's stores, in the directory layout that ``analyze_experiment`` expects. Missing stores are created."""

    spark: SparkSession
    folder: str

    @property
    def log_path(self) -> str:
        return f"{self.folder}/event_log"

    @property
    def manifest_path(self) -> str:
        return f"{self.folder}/session_manifest"

    @property
    def summary_path(self) -> str:
        return f"{self.folder}/session_summary"

    @property
    def collected_path(self) -> str:
        return f"{self.folder}/collected_summaries"

    def reset(self) -> None:
        """Truncate the stores, keeping their schemas, and reset ingestion and read progress to allow reprocessing."""
        # Clear the checkpoint first, so a failure midway cannot leave an empty log whose input files are skipped.
        Location(self.spark, self._intake.path).set_aside()
        log_store(self.spark, self.log_path).reset()
        reset_manifest(self.spark, self.manifest_path)
        write_csv(
            create_small_dataframe(self.spark, [], schemas.SESSION_SUMMARY),
            self.summary_path,
        )
        if Location(self.spark, self.collected_path).exists():
            summary_store(self.spark, self.collected_path).reset()

    def migrate(
        self, legacy_path: str, packed: bool = False
    ) -> dict[str, MigrationResult]:
        """Backfill missing stores from legacy files: a packed table with ``table_kind``, or one directory per kind."""
        targets = {
            EVENT_LOG: self.log_path,
            SESSION_SUMMARY: self.collected_path,
            MANIFEST: self.manifest_path,
        }
        legacy = Location(self.spark, legacy_path).require()
        sources = {kind: legacy if packed else legacy / kind for kind in targets}
        jobs = {
            kind: partial(
                migrate_legacy_files,
                self.spark,
                kind,
                source.path,
                targets[kind],
                packed,
            )
            for kind, source in sources.items()
            if source.exists()
        }
        if not jobs:
            raise InputError(f"{legacy_path} has none of the folders {list(targets)}.")
        return dict(zip(jobs, run_concurrently(self.spark, *jobs.values())))

    def create(self) -> None:
        """Create the event log and the manifest if they do not exist."""
        log_store(self.spark, self.log_path).create()
        if not Location(self.spark, self.manifest_path).exists():
            self.enroll(create_small_dataframe(self.spark, [], schemas.MANIFEST))

    def enroll(self, sessions: DataFrame) -> None:
        """Append sessions to the manifest."""
        append_manifest_rows(sessions, self.manifest_path)

    def take_summaries(self, summaries: DataFrame, delivery: str | None = None) -> None:
        """Append external session summaries to the collected summaries table."""
        append_session_summaries(summaries, self.collected_path, delivery)

    def take_batch(self, events: DataFrame, delivery: str | None = None) -> None:
        """Append events to the log."""
        append_events(events, self.log_path, delivery)

    def take_live(self, input_dir: str) -> None:
        """Stream the events added to ``input_dir`` since the last checkpoint into the log, then stop."""
        events = read_stream(self.spark, input_dir, schemas.EVENT_LOG)
        ingest_event_log(events, self.log_path, self._intake).awaitTermination()

    def read_new(self) -> DataFrame:
        """Consume and return the events that the study's incremental reader has not yet read."""
        return read_new_events(
            self.spark,
            self.log_path,
            self._taken_path,
            f"{self.folder}/reader/progress",
        )

    def prune(self) -> DataFrame:
        """Remove runs with no enrolled sessions from the log."""
        return prune_event_log(self.spark, self.log_path, self.manifest_path)

    def settle(self) -> DataFrame:
        """Rebuild the summaries, prune the log to the enrolled runs, and return the ``run_report``."""
        self.create()
        summaries = build_session_summary(
            self.spark, self.log_path, self.manifest_path, self.summary_path
        )
        return run_report(self.prune(), summaries.table)

    def sessions(self) -> DataFrame:
        """Return the ``session_report`` for the manifest, collected summaries, event log and consumed events."""
        return session_report(
            read_manifest(self.spark, self.manifest_path),
            summary_store(self.spark, self.collected_path).read(),
            log_store(self.spark, self.log_path).read(),
            read_ingested_events(self.spark, self.log_path, self._taken_path),
        )

    @property
    def _intake(self) -> StreamConfig:
        return StreamConfig(f"{self.folder}/progress")

    @property
    def _taken_path(self) -> str:
        return f"{self.folder}/reader/taken"


@dataclass(frozen=True)
class StudyInputs:
    """Optional input paths for a study. Setting a ``delivery`` ID makes batch ingestion idempotent."""

    enrolments: str | None = None
    summaries: str | None = None
    batch_events: str | None = None
    live_events: str | None = None
    delivery: str | None = None


@dataclass(frozen=True)
class ResumedStudy:
    """The migration results, the events consumed after each step, and the final ``session_report``."""

    migrations: Mapping[str, MigrationResult]
    reads: Mapping[str, DataFrame]
    sessions: DataFrame

    def report(self) -> dict[str, object]:
        return {
            "migrations": {
                kind: migration.action for kind, migration in self.migrations.items()
            },
            "rejected_files": sum(
                migration.rejected.count() for migration in self.migrations.values()
            ),
            "events_read_after": {
                step: events.count() for step, events in self.reads.items()
            },
            "sessions": self.sessions.count(),
        }


def resume_legacy_study(
    study: Study,
    legacy_path: str,
    inputs: StudyInputs,
    packed: bool = False,
    reset: bool = False,
) -> ResumedStudy:
    """Migrate a study's legacy files, ingest new rows into the same stores, and prune the log.

    The log is read incrementally after every step, so each event is consumed exactly once, even if it is pruned
    later. Unreadable legacy files are listed next to their store, in ``<store>.rejected``. With ``reset``, the
    stores are truncated after the migration, and the same inputs are ingested and read again.
    """
    spark = study.spark
    migrations = study.migrate(legacy_path, packed)
    if reset:
        study.reset()
    study.create()
    reads = {"migration": study.read_new()}
    if inputs.enrolments:
        study.enroll(read_table(spark, inputs.enrolments, infer_types=False))
    if inputs.summaries:
        study.take_summaries(
            read_table(spark, inputs.summaries, infer_types=False), inputs.delivery
        )
    if inputs.batch_events:
        study.take_batch(read_events(spark, inputs.batch_events), inputs.delivery)
        reads["batch"] = study.read_new()
    if inputs.live_events:
        study.take_live(inputs.live_events)
        reads["stream"] = study.read_new()
    study.prune()
    reads["pruning"] = study.read_new()
    return ResumedStudy(migrations, reads, study.sessions())
