"""Queries for visit enrollment, event derivation and event-level views of the log."""

from pyspark.sql import DataFrame, SparkSession

from splitframe.distributed.checkpoints import new_scratch_path
from splitframe.operators import assignment, events, milestones
from splitframe.operators.inference import is_valid_arm
from splitframe.plans import event_log
from splitframe.queries.inputs import load


def enroll_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a session ID, arm and run label to each visit."""
    enrolled = assignment.enroll_visits(load(spark, data_dir, "visits"))
    return enrolled.select(
        "visit_id",
        "session_id",
        "assignment_mode",
        "forced_variant",
        "variant",
        "run_label",
    )


def assign_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a persona to each visit by independent weighted sampling."""
    return assignment.assign_weighted(
        load(spark, data_dir, "visits").select("visit_id"), "visit_id"
    )


def assign_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign personas to enrolled sessions using exact quotas, stratified by arm."""
    sessions = load(spark, data_dir, "session_manifest").filter(is_valid_arm())
    assigned = assignment.assign_balanced(
        sessions, "session_id", ["variant"], output="assigned_persona"
    )
    return assigned.withColumnRenamed("stratum_size", "arm_size")


def write_session_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log from raw UI actions and return the events, numbered within each visit."""
    output_dir = new_scratch_path(spark, "logged")
    visits = load(spark, data_dir, "visits")
    actions = load(spark, data_dir, "ui_actions")
    result = event_log.write_session_log(
        visits, actions, f"{output_dir}/log", f"{output_dir}/summaries"
    )
    return result.events.select(
        "visit_id",
        "event_count",
        "logged_at",
        "event_name",
        "tab_name",
        "duration_seconds",
    )


def first_key_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's first key action, which signals engagement."""
    return milestones.first_key_actions(load(spark, data_dir, "ui_actions"))


def task_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action that completes the task in each visit."""
    return milestones.task_completions(load(spark, data_dir, "ui_actions"))


def number_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each logged event a sequence number within its session."""
    log = load(spark, data_dir, "event_log")
    return events.number_events(log.select("log_seq", "session_id", "event_name"))


def event_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analytics event name and parameters for each logged event."""
    return events.build_event_payloads(load(spark, data_dir, "event_log"))


def tab_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tab change in the log as a virtual page view."""
    return events.tab_transitions(load(spark, data_dir, "event_log"))


def navigation_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the page view, assignment and tab view analytics payloads for session starts and tab changes."""
    return events.build_navigation_payloads(load(spark, data_dir, "event_log"))
