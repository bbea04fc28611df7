"""Queries over the web analytics export, read from a flat table or a collection of files."""

from pyspark.sql import DataFrame, SparkSession

from splitframe.distributed.checkpoints import new_scratch_path
from splitframe.operators import events
from splitframe.operators.analytics_export import (
    normalize_events,
    require_sessions,
    summarize_export,
)
from splitframe.operators.log_quality import reconcile_sessions
from splitframe.plans import analytics_export
from splitframe.plans.analytics_export import EXPORT_ORDER
from splitframe.queries.inputs import load, table_path
from splitframe.sources.export_files import extract_export_records, parse_export_files


def normalize_analytics_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the names, numeric fields and flags of exported events."""
    export_events = load(spark, data_dir, "analytics_events")
    return require_sessions(normalize_events(export_events, keep=[EXPORT_ORDER]))


def carry_session_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill labels and flags across each session's exported events."""
    return events.carry_session_context(
        load(spark, data_dir, "analytics_events"), EXPORT_ORDER
    )


def prepare_analytics_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the session summaries of the flat export."""
    input_path = table_path(data_dir, "analytics_events")
    output_path = new_scratch_path(spark, "summaries")
    return analytics_export.prepare_analytics_export(
        spark, input_path, output_path
    ).table


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from all export files into the canonical ten-column schema."""
    return extract_export_records(
        parse_export_files(spark, table_path(data_dir, "export_files"), packed=True)
    )


def prepare_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the session summaries of the export files."""
    input_path = table_path(data_dir, "export_files")
    output_path = new_scratch_path(spark, "summaries")
    return analytics_export.prepare_export_files(
        spark, input_path, output_path, packed=True
    ).table


def reconcile_log_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile real-user sessions between the server log and the analytics export."""
    export_events = normalize_events(
        load(spark, data_dir, "analytics_events"), keep=[EXPORT_ORDER]
    )
    log = load(spark, data_dir, "event_log")
    return reconcile_sessions(log, summarize_export(export_events, [EXPORT_ORDER]))
