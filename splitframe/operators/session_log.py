"""Derive session events and summaries from visits and their raw actions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from splitframe import schemas
from splitframe.distributed.checkpoints import materialize
from splitframe.distributed.running import (
    running_count,
    latest,
    running_sum,
    with_running_aggregates,
)
from splitframe.distributed.skew import lookup_join
from splitframe.functions.dates import seconds_between, whole_seconds
from splitframe.functions.labels import (
    duration_value,
    key_value_text,
    normalize_data_source,
)
from splitframe.functions.logic import all_of, any_of
from splitframe.functions.text import empty_as_null, null_as_empty
from splitframe.operators.milestones import first_key_action_value, is_action
from splitframe.operators.sessions import is_event
from splitframe.vocabulary import (
    DISCONNECT,
    FIRST_KEY_ACTION,
    KEY_ACTIONS,
    LANDING_VIEW,
    OUTCOMES,
    SESSION_END,
    SESSION_START,
    START_TAB,
    TASK_COMPLETED,
    TASK_COMPLETED_VALUE,
    TASK_STEPS,
)


def _with_progress(actions: DataFrame) -> DataFrame:
    """Deduplicate each visit's actions, add running counts and flags, and drop those after its first disconnect."""
    running_aggs = {
        "tab_name": latest(empty_as_null(col("tab_name"))),
        "disconnects": running_count(is_action(DISCONNECT)),
        "landings": running_count(is_action(LANDING_VIEW)),
        "key_actions": running_count(is_action(*KEY_ACTIONS)),
        **{step: running_count(is_action(step)) for step in TASK_STEPS},
    }
    with_counts = with_running_aggregates(
        actions, ["visit_id"], "action_id", running_aggs, drop_copies=True
    )
    session_actions = with_counts.filter(
        col("disconnects") == is_action(DISCONNECT).cast("int")
    )
    return session_actions.withColumns(
        {
            "first_key_action_taken": col("key_actions") > 0,
            "task_completed": all_of(col(step) > 0 for step in TASK_STEPS),
        }
    )


def _derive_action_events(actions: DataFrame) -> DataFrame:
    """Emit one event per loggable action, followed by a milestone event if the action reaches one."""

    def event_struct(
        condition: Column, count: Column, name: Column | str, value: Column | str
    ) -> Column:
        fields = {"event_count": count, "event_name": name, "event_value": value}
        return when(
            condition,
            struct(*(lit(field).alias(alias) for alias, field in fields.items())),
        )

    is_first_key_action = is_action(*KEY_ACTIONS) & (col("key_actions") == 1)
    completes_task = col("task_completed") & any_of(
        is_action(step) & (col(step) == 1) for step in TASK_STEPS
    )
    counter_cols = ("landings", "key_actions", "disconnects", *OUTCOMES)
    # Count the start event plus every event logged since. An action never reaches both milestones at once.
    cumulative_count = 1 + sum(col(name).cast("bigint") for name in counter_cols)
    action_event_count = cumulative_count - (is_first_key_action | completes_task).cast(
        "bigint"
    )
    action_event_name = when(is_action(DISCONNECT), SESSION_END).otherwise(
        col("action_name")
    )
    candidate_events = array(
        event_struct(
            lit(True), action_event_count, action_event_name, col("action_value")
        ),
        event_struct(
            is_first_key_action,
            cumulative_count,
            FIRST_KEY_ACTION,
            first_key_action_value(),
        ),
        event_struct(
            completes_task, cumulative_count, TASK_COMPLETED, TASK_COMPLETED_VALUE
        ),
    )
    loggable_actions = _with_progress(actions).filter(
        is_action(LANDING_VIEW, *KEY_ACTIONS, DISCONNECT)
    )
    events = loggable_actions.select(
        "visit_id", "acted_at", "tab_name", *OUTCOMES, inline(candidate_events)
    )
    return events.filter(col("event_name").isNotNull())


def _with_event_offsets(sessions: DataFrame, action_events: DataFrame) -> DataFrame:
    """Add ``events_before``, the total event count of all earlier visits, including their start events."""
    event_counts = action_events.groupBy("visit_id").agg(
        F.max("event_count").alias("n_events")
    )
    with_counts = sessions.join(event_counts, "visit_id", "left").fillna(
        {"n_events": 1}
    )
    one_group = materialize(with_counts.withColumn("everyone", lit(True)))
    totals = with_running_aggregates(
        one_group, ["everyone"], "visit_id", {"n_so_far": running_sum(col("n_events"))}
    )
    return totals.select(
        *sessions.columns, (col("n_so_far") - col("n_events")).alias("events_before")
    )


def derive_session_events(sessions: DataFrame, actions: DataFrame) -> DataFrame:
    """Derive the log events for enrolled visits, numbered within each session by ``event_count``.

    A session starts when its visit opens and ends at the first disconnect. Landing views and key actions
    keep their action names, and each milestone immediately follows the action that triggered it.
    Actions are deduplicated. ``sessions`` is the output of ``enroll_visits``.

    ``event_no`` is a global 1-based sequence number, ordered by visit. Per-visit offsets come from a running
    sum and are joined to the events along with the session attributes, which avoids a global sort of the events.
    """
    session_cols = (
        "visit_id",
        "opened_at",
        "session_id",
        "assignment_mode",
        "variant",
        "run_label",
    )
    data_source = normalize_data_source(col("data_source")).alias("data_source")
    action_events = materialize(
        _derive_action_events(actions.select(*schemas.ACTIONS.names))
    )
    sessions = materialize(
        _with_event_offsets(sessions.select(*session_cols, data_source), action_events)
    )

    start_events = sessions.withColumns(
        {
            "event_count": lit(1),
            "acted_at": col("opened_at"),
            "event_name": lit(SESSION_START),
        }
    )
    enriched_events = lookup_join(action_events, sessions, ["visit_id"], "inner")

    duration = F.round(seconds_between(col("opened_at"), col("acted_at")), 2)
    variant_field = {"variant": col("variant")}
    event_value = (
        when(
            is_event(SESSION_START),
            key_value_text(
                {"assignment_mode": col("assignment_mode"), **variant_field}
            ),
        )
        .when(is_event(LANDING_VIEW), key_value_text(variant_field))
        .when(is_event(SESSION_END), duration_value(duration))
        .otherwise(null_as_empty(col("event_value")))
    )
    return enriched_events.unionByName(start_events, allowMissingColumns=True).select(
        "visit_id",
        "event_count",
        (col("events_before") + col("event_count")).alias("event_no"),
        "session_id",
        "variant",
        "run_label",
        whole_seconds(col("acted_at")).alias("logged_at"),
        "event_name",
        event_value.alias("event_value"),
        coalesce("tab_name", lit(START_TAB)).alias("tab_name"),
        "data_source",
        *(coalesce(outcome, lit(False)).alias(outcome) for outcome in OUTCOMES),
        when(is_event(SESSION_END), duration.cast("double")).alias("duration_seconds"),
    )


def ended_session_summaries(events: DataFrame) -> DataFrame:
    """Build one summary per ended session, using only the end events from ``derive_session_events``."""
    summary_cols = {
        "persona": lit(None).cast("string"),
        "session_duration": col("duration_seconds"),
        "num_events": col("event_count"),
    }
    end_events = events.filter(is_event(SESSION_END))
    return end_events.withColumns(summary_cols).select(*schemas.SESSION_SUMMARY.names)
