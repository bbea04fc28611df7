"""Queries that run a streaming job until all input is processed, then return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from splitframe import schemas
from splitframe.distributed.checkpoints import new_scratch_path
from splitframe.plans.event_log import log_store
from splitframe.plans.summaries import summary_store
from splitframe.queries.inputs import table_path
from splitframe.streaming import event_log, sessions, visits
from splitframe.streaming.runner import StreamConfig, read_stream


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, "event_log"), schemas.EVENT_LOG)


def _read_action_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, "ui_actions"), schemas.ACTIONS)


def _create_stream_run(spark: SparkSession) -> tuple[str, StreamConfig]:
    run_dir = new_scratch_path(spark, "stream")
    return f"{run_dir}/output", StreamConfig(f"{run_dir}/progress")


def stream_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event stream and return the logs for both data sources."""
    output_path, config = _create_stream_run(spark)
    event_log.ingest_event_log(
        _read_event_stream(spark, data_dir), output_path, config
    ).awaitTermination()
    return log_store(spark, output_path).read()


def stream_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a summary as each session in the event stream ends, and return the summaries."""
    output_path, config = _create_stream_run(spark)
    events_df = _read_event_stream(spark, data_dir)
    sessions.summarize_ended_sessions(events_df, output_path, config).awaitTermination()
    return summary_store(spark, output_path).read()


def stream_idle_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all sessions in the event stream, splitting them on inactivity gaps over 30 minutes."""
    output_path, config = _create_stream_run(spark)
    sessions.summarize_idle_sessions(
        _read_event_stream(spark, data_dir), output_path, config
    ).awaitTermination()
    return sessions.idle_summary_table(spark, output_path).read()


def stream_variant_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session counts and outcome rates per run and variant."""
    output_path, config = _create_stream_run(spark)
    sessions.keep_scoreboard(
        _read_event_stream(spark, data_dir), output_path, config
    ).awaitTermination()
    return sessions.scoreboard_table(spark, output_path).read()


def stream_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the milestones reached by each visit in the action stream."""
    output_path, config = _create_stream_run(spark)
    visits.track_milestones(
        _read_action_stream(spark, data_dir), output_path, config
    ).awaitTermination()
    return visits.milestone_table(spark, output_path).read()


def stream_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heartbeat events at 10-second intervals for visits that have stopped."""
    output_path, config = _create_stream_run(spark)
    actions_df = _read_action_stream(spark, data_dir)
    visits_path = table_path(data_dir, "visits")
    visits.emit_heartbeats(
        actions_df, visits_path, output_path, config
    ).awaitTermination()
    return visits.heartbeat_table(spark, output_path).read()


def stream_exit_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each visit as of the first time its page was hidden."""
    output_path, config = _create_stream_run(spark)
    actions_df = _read_action_stream(spark, data_dir)
    visits_path = table_path(data_dir, "visits")
    visits.summarize_exits(
        actions_df, visits_path, output_path, config
    ).awaitTermination()
    return visits.exit_summary_table(spark, output_path).read()
