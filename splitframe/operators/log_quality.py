"""Data quality checks for the event log: logging rules and reconciliation with the analytics export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, when

from splitframe.functions.aggregates import last_where
from splitframe.functions.labels import is_real_source
from splitframe.functions.logic import all_of, any_of
from splitframe.functions.text import null_as_empty
from splitframe.operators.sessions import (
    filter_identified_events,
    is_event,
    outcome_flags,
)
from splitframe.vocabulary import (
    ARMS,
    FIRST_KEY_ACTION,
    KEY_ACTIONS,
    SESSION_END,
    SESSION_START,
    TASK_COMPLETED,
    TASK_STEPS,
)


def audit_sessions(log: DataFrame) -> DataFrame:
    """Return one row per session and violated logging rule.

    A valid session has one start, one end, one arm and one run. It logs each milestone exactly
    once if the required actions occurred, and never otherwise.
    """
    event_names = (
        SESSION_START,
        SESSION_END,
        FIRST_KEY_ACTION,
        TASK_COMPLETED,
        *KEY_ACTIONS,
    )
    # Group by the run label instead of aggregating it to avoid sorting the whole log.
    run_counts = (
        filter_identified_events(log)
        .groupBy("session_id", null_as_empty(col("run_label")))
        .agg(
            count("*").alias("n_events"),
            *(count_if(is_event(name)).alias(name) for name in event_names),
            *(count_if(col("variant") == arm).alias(arm) for arm in ARMS),
        )
    )
    has_key_action = any_of(F.sum(action) > 0 for action in KEY_ACTIONS)
    has_all_steps = all_of(F.sum(step) > 0 for step in TASK_STEPS)
    issues = {
        "start_count": F.sum(SESSION_START) != 1,
        "end_count": F.sum(SESSION_END) != 1,
        "first_key_action_count": F.sum(FIRST_KEY_ACTION) != has_key_action.cast("int"),
        "task_completed_count": F.sum(TASK_COMPLETED) != has_all_steps.cast("int"),
        "mixed_variant": all_of(F.sum(arm) > 0 for arm in ARMS),
        "mixed_run": count("*") > 1,
    }
    sessions = run_counts.groupBy("session_id").agg(
        array(
            *(when(is_violated, issue) for issue, is_violated in issues.items())
        ).alias("issues"),
        F.sum("n_events").alias("n_events"),
    )
    exploded = sessions.select(
        "session_id", explode("issues").alias("issue"), "n_events"
    )
    return exploded.dropna(subset="issue")


def reconcile_sessions(log: DataFrame, export_summaries: DataFrame) -> DataFrame:
    """Reconcile real-user sessions between the log and the export, reporting presence and field matches."""
    variant = last_where(col("variant"), col("variant") != "", col("log_seq"))
    log_summaries = (
        filter_identified_events(log)
        .filter(is_real_source(col("data_source")))
        .groupBy("session_id")
        .agg(
            null_as_empty(variant).alias("variant"),
            *outcome_flags(),
            count("*").alias("num_events"),
        )
    )

    def column_matches(name: str) -> Column:
        return col(f"log.{name}") == col(f"export.{name}")

    log_events = col("log.num_events")
    export_events = col("export.num_events")
    presence = when(log_events.isNull(), "export_only").when(
        export_events.isNull(), "log_only"
    )
    return (
        log_summaries.alias("log")
        .join(export_summaries.alias("export"), "session_id", "full")
        .select(
            "session_id",
            presence.otherwise("both").alias("presence"),
            column_matches("variant").alias("same_variant"),
            column_matches("first_key_action_taken").alias("same_first_key_action"),
            column_matches("task_completed").alias("same_task_completed"),
            log_events.alias("log_events"),
            export_events.alias("export_events"),
        )
    )
