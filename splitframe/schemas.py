"""Fixed schemas for the experiment tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# log_seq is the append order. Timestamps have one-second precision, so only log_seq reliably orders a session's events.
EVENT_LOG = _build_schema(
    log_seq=LongType(),
    session_id=StringType(),
    variant=StringType(),
    run_label=StringType(),
    logged_at=TimestampNTZType(),
    event_name=StringType(),
    event_value=StringType(),
    tab_name=StringType(),
    data_source=StringType(),
)

# Legacy tables have no position column, so migrated rows are ordered by source file and record number.
LEGACY_LINEAGE_COLUMNS = ("legacy_id", "record_no")

MANIFEST = _build_schema(
    session_id=StringType(),
    variant=StringType(),
    persona=StringType(),
    run_label=StringType(),
    planned_dataset=StringType(),
    data_source=StringType(),
)

SESSION_SUMMARY = _build_schema(
    session_id=StringType(),
    variant=StringType(),
    persona=StringType(),
    run_label=StringType(),
    data_source=StringType(),
    first_key_action_taken=BooleanType(),
    task_completed=BooleanType(),
    session_duration=DoubleType(),
    num_events=LongType(),
)

# action_id orders actions chronologically; rows with the same action_id are duplicates.
ACTIONS = _build_schema(
    action_id=LongType(),
    visit_id=LongType(),
    acted_at=TimestampNTZType(),
    action_name=StringType(),
    action_value=StringType(),
    tab_name=StringType(),
)
