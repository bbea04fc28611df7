"""Gap-based sessionization: split each session into windows on inactivity, without requiring an end event.

Events are pre-aggregated per *slot*, a tumbling window as long as the idle timeout, which cannot contain an idle gap.
This plain aggregation combines map-side before the shuffle and can be maintained in a stream without a watermark.
``session_window`` then merges slots within the timeout of each other, so it sees few rows even for a stuck session.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    make_interval,
    struct,
    when,
)

from splitframe.errors import InputError
from splitframe.functions.dates import seconds_between
from splitframe.functions.labels import extract_duration, normalize_data_source
from splitframe.functions.text import null_as_empty
from splitframe.operators.sessions import (
    filter_identified_events,
    is_event,
    outcome_flags,
)
from splitframe.vocabulary import OUTCOMES, SESSION_END

IDLE_SECONDS = 1800
SLOT_KEYS = ("session_id", "slot")

_LABEL_COLUMNS = ("variant", "run_label", "data_source")


def _min_timestamp() -> Column:
    """Return a timestamp earlier than all events, also used as the sentinel for null timestamps."""
    return expr("timestamp_ntz '0001-01-01'")


def select_session_events(log_df: DataFrame) -> DataFrame:
    """Select events that belong to a session, keeping only the columns ``aggregate_slots`` needs."""
    duration = when(is_event(SESSION_END), extract_duration(col("event_value"))).alias(
        "duration"
    )
    return filter_identified_events(log_df).select(
        "session_id", "log_seq", "logged_at", "event_name", duration, *_LABEL_COLUMNS
    )


def aggregate_slots(events_df: DataFrame, idle_seconds: int) -> DataFrame:
    """Compute mergeable aggregates per session and slot from batch or streaming ``select_session_events`` output."""
    if not idle_seconds > 0:
        raise InputError(f"The idle gap must be positive, not {idle_seconds}.")

    def get_last_non_empty(label: str) -> Column:
        return F.max(
            when(col(label) != "", struct("log_seq", col(label).alias("value")))
        ).alias(label)

    slot = floor(
        seconds_between(_min_timestamp(), coalesce("logged_at", _min_timestamp()))
        / idle_seconds
    ).cast("bigint")
    return (
        events_df.withColumn("slot", slot)
        .groupBy(*SLOT_KEYS)
        .agg(
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
            F.min(when(is_event(SESSION_END), struct("log_seq", "duration"))).alias(
                "end"
            ),
            *map(get_last_non_empty, _LABEL_COLUMNS),
            *outcome_flags(),
            count("*").alias("num_events"),
        )
    )


def merge_slots(slots_df: DataFrame, idle_seconds: int) -> DataFrame:
    """Merge ``aggregate_slots`` output into session windows. The input must include every slot of its sessions."""
    active_seconds = coalesce(seconds_between(col("first_at"), col("last_at")), lit(0))
    # A slot's window ends one idle timeout after its last event. Windows that share a boundary are merged too.
    session_window = F.session_window(
        "opens_at", make_interval(secs=active_seconds + idle_seconds)
    )
    started_at = F.min("first_at")
    last_seen_at = F.max("last_at")
    end_event = F.min("end")
    variant, run_label, data_source = (
        null_as_empty(F.max(label)["value"]) for label in _LABEL_COLUMNS
    )
    observed_duration = seconds_between(started_at, last_seen_at).cast("double")
    grouped_slots = slots_df.withColumn(
        "opens_at", coalesce("first_at", _min_timestamp())
    ).groupBy("session_id", session_window)
    return grouped_slots.agg(
        started_at.alias("started_at"),
        last_seen_at.alias("last_seen_at"),
        end_event.isNotNull().alias("has_end"),
        variant.alias("variant"),
        run_label.alias("run_label"),
        normalize_data_source(data_source).alias("data_source"),
        *(bool_or(outcome).alias(outcome) for outcome in OUTCOMES),
        when(end_event.isNull(), observed_duration)
        .otherwise(end_event["duration"])
        .alias("session_duration"),
        F.sum("num_events").alias("num_events"),
    ).drop("session_window")


def summarize_session_windows(
    log_df: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Return one summary per session window, in which consecutive events are at most ``idle_seconds`` apart.

    The duration comes from the window's first end event, or else is the time from its first event to its last.
    Each label takes its last non-empty value. A session's events with null timestamps form a single window.
    """
    return merge_slots(
        aggregate_slots(select_session_events(log_df), idle_seconds), idle_seconds
    )
