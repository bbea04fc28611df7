"""Aggregate the event log to session level.

Every rollup uses partial aggregation before the shuffle, so a heavily skewed session adds
only the cost of scanning its rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by

from splitframe import schemas
from splitframe.distributed.checkpoints import materialize
from splitframe.distributed.ranks import with_rank
from splitframe.distributed.skew import lookup_join, salted_join
from splitframe.functions.aggregates import any_true, first_where, last_where
from splitframe.functions.dates import seconds_between
from splitframe.functions.labels import duration_value, extract_duration
from splitframe.functions.text import empty_as_null
from splitframe.operators.conform import conform, fill_nulls_with_empty
from splitframe.vocabulary import (
    MAIN_RUN,
    OUTCOME_EVENTS,
    OUTCOMES,
    REAL_USER,
    SESSION_END,
    SIMULATED,
    START_TAB,
)


def is_event(*names: str) -> Column:
    """Return a predicate matching log rows with any of the given event names."""
    return col("event_name").isin(*names)


def filter_identified_events(log: DataFrame) -> DataFrame:
    """Keep events with a non-null, non-empty session ID."""
    return log.filter(col("session_id") != "")


def outcome_flags() -> list[Column]:
    """Return one aggregate expression per outcome, true if the session logged its milestone event."""
    return [
        any_true(is_event(event)).alias(outcome)
        for outcome, event in OUTCOME_EVENTS.items()
    ]


def session_metrics() -> list[Column]:
    """Return aggregate expressions for the four session metrics. Duration comes from the first end event."""
    duration = extract_duration(col("event_value"))
    return [
        *outcome_flags(),
        first_where(duration, is_event(SESSION_END), col("log_seq")).alias(
            "session_duration"
        ),
        count("*").alias("num_events"),
    ]


def summarize_sessions(log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Build one summary per manifest row by joining event metrics on session ID and run label.

    Variant and persona come from the manifest. Sessions without events get false outcome flags, a null
    duration and an event count of zero. Events with no match in the manifest are ignored.
    """
    join_keys = ["session_id", "run_label"]
    events = fill_nulls_with_empty(conform(log, schemas.EVENT_LOG), "run_label")
    enrolled_sessions = fill_nulls_with_empty(
        conform(manifest, schemas.MANIFEST), "run_label"
    )
    with_metrics = salted_join(
        enrolled_sessions, events.groupBy(*join_keys).agg(*session_metrics()), join_keys
    )
    return (
        with_metrics.fillna({**dict.fromkeys(OUTCOMES, False), "num_events": 0})
        .withColumn("data_source", lit(SIMULATED))
        .select(*schemas.SESSION_SUMMARY.names)
    )


def combine_summaries(simulated: DataFrame, real: DataFrame) -> DataFrame:
    """Union simulated and real-user summaries, tagged by data source, without deduplicating."""
    simulated_summaries = conform(simulated, schemas.SESSION_SUMMARY).withColumn(
        "data_source", lit(SIMULATED)
    )
    real_summaries = conform(real, schemas.SESSION_SUMMARY).withColumns(
        {"data_source": lit(REAL_USER), "persona": empty_as_null(col("persona"))}
    )
    return simulated_summaries.unionByName(real_summaries)


def in_cohort(source: str = SIMULATED, run_label: str | None = MAIN_RUN) -> Column:
    """Return a predicate matching summaries by data source and, unless it is None, ``run_label``."""
    matches_source = col("data_source") == source
    return (
        matches_source
        if run_label is None
        else matches_source & (col("run_label") == run_label)
    )


def distinct_run_labels(manifest: DataFrame) -> DataFrame:
    """Return the distinct non-empty run labels in a manifest."""
    labels = (
        conform(manifest, schemas.MANIFEST)
        .select("run_label")
        .filter(col("run_label") != "")
    )
    return materialize(labels.distinct())


def filter_manifest_runs(log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Keep events whose non-empty ``run_label`` is in the manifest. A log without that column is returned as is."""
    if "run_label" not in log.columns:
        return log
    return lookup_join(log, distinct_run_labels(manifest), ["run_label"], "left_semi")


def latest_sessions(log: DataFrame) -> DataFrame:
    """Return each run's last session to start in log order, its first ``log_seq``, and the run's session count."""
    sessions = fill_nulls_with_empty(
        filter_identified_events(log), "run_label"
    ).groupBy("run_label", "session_id")
    return (
        sessions.agg(F.min("log_seq").alias("first_log_seq"))
        .groupBy("run_label")
        .agg(
            max_by("session_id", "first_log_seq").alias("session_id"),
            F.max("first_log_seq").alias("first_log_seq"),
            count("*").alias("n_sessions"),
        )
    )


def missing_session_ends(log: DataFrame) -> DataFrame:
    """Return the last known attributes, last timestamp and duration of each session without an end event."""

    def last_non_empty(name: str, default: str = "") -> Column:
        value = last_where(col(name), col(name) != "", col("log_seq"))
        return coalesce(value, lit(default)).alias(name)

    duration = seconds_between(F.min("logged_at"), F.max("logged_at"))
    # Aggregating the string attributes requires a sort, so first find the few open sessions with a cheaper aggregate.
    end_flags = (
        filter_identified_events(log)
        .groupBy("session_id")
        .agg(any_true(is_event(SESSION_END)).alias("has_end"))
    )
    open_sessions = materialize(end_flags.filter(~col("has_end")).select("session_id"))
    return (
        lookup_join(log, open_sessions, ["session_id"], "left_semi")
        .groupBy("session_id")
        .agg(
            last_non_empty("variant"),
            last_non_empty("run_label"),
            last_non_empty("data_source"),
            last_non_empty("tab_name", START_TAB),
            F.max("logged_at").alias("ended_at"),
            duration.cast("double").alias("duration_seconds"),
        )
    )


def assign_log_seq(
    last_log_seq: int, events: DataFrame, order_by: list[str]
) -> DataFrame:
    """Assign ``log_seq`` to new events in ``order_by`` order, starting after ``last_log_seq``."""
    ranked = with_rank(events, [], order_by, "log_seq")
    return ranked.withColumn("log_seq", col("log_seq") + last_log_seq)


def close_sessions(log: DataFrame, last_log_seq: int = 0) -> DataFrame:
    """Return the log with an end event added for every open session. This operation is idempotent.

    New events are numbered after both the existing events and ``last_log_seq``, which may belong to a pruned event.
    """
    last_log_seq = max(last_log_seq, log.agg(F.max("log_seq")).first()[0] or 0)
    end_events = missing_session_ends(log).withColumns(
        {
            "logged_at": col("ended_at"),
            "event_name": lit(SESSION_END),
            "event_value": duration_value(col("duration_seconds")),
        }
    )
    sequenced_events = assign_log_seq(
        last_log_seq, end_events, ["logged_at", "session_id"]
    )
    return log.unionByName(
        sequenced_events.select(*schemas.EVENT_LOG.names), allowMissingColumns=True
    )
