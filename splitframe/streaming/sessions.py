"""Streaming jobs that maintain the session tables and the scoreboard from the live event log.

Every job deduplicates events, so those redelivered by a log rewrite are counted once. To detect a first
occurrence, a job aggregates ``batch_time``: in a stream, ``current_timestamp`` is constant within a
micro-batch and keeps the same value when that batch is replayed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    current_timestamp,
    lit,
    struct,
    substring,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from splitframe.distributed.skew import lookup_join
from splitframe.errors import InputError
from splitframe.functions.labels import extract_duration, normalize_data_source
from splitframe.functions.text import null_as_empty
from splitframe.operators.conform import fill_nulls_with_empty
from splitframe.operators.idle_sessions import (
    IDLE_SECONDS,
    SLOT_KEYS,
    merge_slots,
    aggregate_slots,
    select_session_events,
)
from splitframe.operators.inference import is_valid_arm
from splitframe.operators.sessions import (
    filter_identified_events,
    is_event,
    outcome_flags,
)
from splitframe.plans.summaries import summary_store
from splitframe.sources.storage import Location
from splitframe.streaming.event_log import deduplicate_events
from splitframe.streaming.keyed_table import KeyedTable
from splitframe.streaming.runner import StreamConfig
from splitframe.vocabulary import (
    FIRST_KEY_ACTION,
    OUTCOME_EVENTS,
    SESSION_END,
    TASK_COMPLETED,
)


def _session_start_day() -> Column:
    """Extract the start day from the session id prefix. The sessions in a batch span only a few days."""
    return substring("session_id", 1, 8)


def _with_batch_time(stream: DataFrame) -> DataFrame:
    return stream.withColumn("batch_time", current_timestamp())


def _first_end_event(*extra_cols: str) -> Column:
    """Build an aggregate for a session's first end event, as a struct of ``log_seq`` and ``extra_cols``."""
    return F.min(when(is_event(SESSION_END), struct("log_seq", *extra_cols)))


def get_session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``upsert_sessions``."""
    schema = (
        "session_id string, run_label string, first_key_action_taken boolean, task_completed boolean, "
        "session_duration double, num_events bigint, last_log_seq bigint"
    )
    return KeyedTable(
        spark, path, schema, ["session_id", "run_label"], _session_start_day()
    )


def upsert_sessions(
    events: DataFrame, output_path: str, progress: StreamConfig
) -> StreamingQuery:
    """Upsert one row of metrics per session and run, including open sessions. Events may arrive in any order."""
    table = get_session_table(events.sparkSession, output_path)
    duration = when(is_event(SESSION_END), extract_duration(col("event_value"))).alias(
        "duration"
    )
    session_events = fill_nulls_with_empty(
        filter_identified_events(events), "run_label"
    ).select(*table.keys, "log_seq", "event_name", duration)
    totals = (
        deduplicate_events(session_events)
        .groupBy(*table.keys)
        .agg(
            *outcome_flags(),
            _first_end_event("duration")["duration"].alias("session_duration"),
            count("*").alias("num_events"),
            F.max("log_seq").alias("last_log_seq"),
        )
    )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        table.replace(progress, batch_id, updates.select(*table.keys), updates)

    return progress.start_stored(totals, upsert_batch)


def _require_log_order(
    updates: DataFrame, batch_id: int, progress: StreamConfig
) -> None:
    """Track the ``log_seq`` high-water mark and reject out-of-order batches, which could contradict past summaries."""
    high_water_dir = Location(updates.sparkSession, progress.path) / "last_positions"
    previous_max_seq = (high_water_dir / str(batch_id - 1)).read_text()
    first_new_seq = when(
        col("latest.batch_time") == col("batch_time"), -col("latest.negated_seq")
    )
    min_seq, max_seq = updates.agg(F.min(first_new_seq), F.max("last_seq")).first()
    if previous_max_seq and min_seq is not None and min_seq <= int(previous_max_seq):
        raise InputError(
            f"Events arrive out of log_seq order: {min_seq} after {previous_max_seq}. Deliver files in order, "
            "or start again with new progress and output folders and without a limit on files per batch."
        )
    (high_water_dir / str(batch_id)).write_text(
        (previous_max_seq or "") if max_seq is None else str(max_seq)
    )


def _get_newly_ended_sessions(updates: DataFrame, batch_events: DataFrame) -> DataFrame:
    """Return summaries of the sessions whose first end event is in this batch."""
    end_seq = col("end.log_seq")
    ended = updates.filter(col("end.batch_time") == col("batch_time"))

    # Few sessions have events after their end event, and those events can only be in this same batch.
    sessions_with_trailing_events = ended.filter(col("last_seq") > end_seq).select(
        "session_id", end_seq.alias("end_seq")
    )
    trailing_events = lookup_join(
        batch_events, sessions_with_trailing_events, ["session_id"], "inner"
    ).filter(col("log_seq") > col("end_seq"))
    trailing_counts = trailing_events.groupBy("session_id").agg(
        count_distinct("log_seq").alias("after_end")
    )
    return ended.join(trailing_counts, "session_id", "left").select(
        "session_id",
        lit(None).alias("persona"),
        "end.closing.*",
        *(
            coalesce(col(flag) < end_seq, lit(False)).alias(flag)
            for flag in OUTCOME_EVENTS
        ),
        (col("n_events") - coalesce("after_end", lit(0))).alias("num_events"),
    )


def summarize_ended_sessions(
    events: DataFrame, output_path: str, progress: StreamConfig
) -> StreamingQuery:
    """Append each session's summary to the table for its data source when the session ends.

    Batches must arrive in ``log_seq`` order, as they do when tailing an append-only log; otherwise the
    stream fails. A session closes at its first end event, which provides its labels and duration;
    later events are ignored.
    """
    end_attributes = struct(
        null_as_empty(col("variant")).alias("variant"),
        null_as_empty(col("run_label")).alias("run_label"),
        normalize_data_source(col("data_source")).alias("data_source"),
        extract_duration(col("event_value")).alias("session_duration"),
    )
    session_events = filter_identified_events(events).select(
        "session_id",
        "log_seq",
        "event_name",
        when(is_event(SESSION_END), end_attributes).alias("closing"),
    )
    totals = (
        _with_batch_time(deduplicate_events(session_events))
        .groupBy("session_id")
        .agg(
            count("*").alias("n_events"),
            F.max("log_seq").alias("last_seq"),
            F.max(struct("batch_time", (-col("log_seq")).alias("negated_seq"))).alias(
                "latest"
            ),
            _first_end_event("batch_time", "closing").alias("end"),
            *(
                F.min(when(is_event(event), col("log_seq"))).alias(flag)
                for flag, event in OUTCOME_EVENTS.items()
            ),
        )
    )
    store = summary_store(events.sparkSession, output_path)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        updates = batch.filter("log_seq is null")
        batch_events = batch.select("session_id", "log_seq").dropna()
        _require_log_order(updates, batch_id, progress)
        store.append(
            _get_newly_ended_sessions(updates, batch_events),
            progress.delivery_name(store.spark, batch_id),
        )

    # The running count cannot exclude events after an end that is not yet known, so also emit each batch's log_seq values.
    totals_and_events = _with_batch_time(totals).unionByName(
        session_events.select("session_id", "log_seq"), allowMissingColumns=True
    )
    return progress.start_stored(totals_and_events, append_batch)


def idle_summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``summarize_idle_sessions``."""
    schema = (
        "session_id string, started_at timestamp_ntz, last_seen_at timestamp_ntz, has_end boolean, variant string, "
        "run_label string, data_source string, first_key_action_taken boolean, task_completed boolean, "
        "session_duration double, num_events bigint"
    )
    return KeyedTable(
        spark, path, schema, ["session_id", "started_at"], _session_start_day()
    )


def summarize_idle_sessions(
    events: DataFrame,
    output_path: str,
    progress: StreamConfig,
    idle_seconds: int = IDLE_SECONDS,
) -> StreamingQuery:
    """Maintain summaries of all sessions, open or ended, split into session windows at inactivity gaps.

    The output matches ``summarize_session_windows`` for any arrival order: a late event that changes a window or
    merges two replaces their summaries. The gap duration is stored with the checkpoint and cannot change later.
    """
    spark = events.sparkSession
    totals = aggregate_slots(
        deduplicate_events(select_session_events(events)), idle_seconds
    )
    if not (Location(spark, progress.path) / "idle_seconds").claim(str(idle_seconds)):
        raise InputError(
            "This stream was started with another idle gap; a new gap needs new progress and output."
        )
    table = idle_summary_table(spark, output_path)
    slot_table = KeyedTable(
        spark,
        f"{progress.path}/slots",
        totals.schema.toNullable().toDDL(),
        SLOT_KEYS,
        _session_start_day(),
    )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        slot_table.replace(progress, batch_id, updates.select(*SLOT_KEYS), updates)
        session_ids = updates.select("session_id")
        table.replace(
            progress,
            batch_id,
            session_ids,
            merge_slots(slot_table.matching(session_ids), idle_seconds),
        )

    return progress.start_stored(totals, upsert_batch)


def scoreboard_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``keep_scoreboard``."""
    schema = (
        "run_label string, variant string, n_sessions bigint, n_first_key_action bigint, "
        "n_task_completed bigint, n_events bigint, "
        "first_key_action_rate double, task_completed_rate double"
    )
    return KeyedTable(spark, path, schema, ["run_label", "variant"], col("variant"))


def keep_scoreboard(
    events: DataFrame, output_path: str, progress: StreamConfig
) -> StreamingQuery:
    """Maintain exact session counts and outcome rates per run and arm, updated after each batch."""
    table = scoreboard_table(events.sparkSession, output_path)
    milestones = (FIRST_KEY_ACTION, TASK_COMPLETED)
    count_conditions = {
        "n_sessions": lit(True),
        **{f"n_{name}": is_event(name) for name in milestones},
    }

    def get_unique_batch_time(condition: Column) -> Column:
        """Build an aggregate for the batch time shared by all of a session's matching rows, or null if there is none."""
        batch_times = when(condition, col("batch_time"))
        return when(F.min(batch_times) == F.max(batch_times), F.min(batch_times))

    keys = [*table.keys, "session_id"]
    session_events = fill_nulls_with_empty(
        filter_identified_events(events).filter(is_valid_arm()), "run_label"
    ).select(*keys, "log_seq", "event_name")
    # Besides the per-session rows, each run and arm gets a subtotal row (null session_id) counting all its events.
    totals = (
        _with_batch_time(deduplicate_events(session_events))
        .groupingSets([keys, table.keys], *keys)
        .agg(
            *(
                get_unique_batch_time(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            count("*").alias("n_events"),
        )
    )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        is_session = col("session_id").isNotNull()
        increments = {
            name: (is_session & col(name).eqNullSafe(col("batch_time"))).cast("bigint")
            for name in count_conditions
        }
        count_updates = updates.withColumns(
            increments | {"n_events": when(~is_session, col("n_events"))}
        )
        affected_keys = updates.filter(~is_session).select(*table.keys)
        merged = (
            table.matching(affected_keys)
            .unionByName(count_updates, allowMissingColumns=True)
            .groupBy(*table.keys)
            .agg(
                *(F.sum(name).alias(name) for name in count_conditions),
                F.max("n_events").alias("n_events"),
            )
        )
        rates = {
            f"{name}_rate": col(f"n_{name}") / col("n_sessions") for name in milestones
        }
        table.replace(progress, batch_id, affected_keys, merged.withColumns(rates))

    return progress.start_stored(_with_batch_time(totals), upsert_batch)
