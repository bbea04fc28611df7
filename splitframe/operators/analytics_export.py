"""Normalize a flat web-analytics export with varying headers into typed events and session summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, upper

from splitframe.errors import InputError
from splitframe.functions.aggregates import any_true, last_valid_label
from splitframe.functions.columns import column
from splitframe.functions.labels import (
    normalize_data_source,
    normalize_event_name,
    matches_event_name,
)
from splitframe.functions.numbers import to_count, to_number
from splitframe.functions.text import is_blank, null_as_empty, to_flag
from splitframe.vocabulary import MEASURES, OUTCOME_EVENTS, OUTCOMES, REAL_USER


def _parameter_aliases(name: str) -> tuple[str, ...]:
    # Header formats that export tools use for event parameter columns.
    return (
        name,
        f"Event parameter: {name}",
        f"Custom parameter: {name}",
        f"customEvent:{name}",
    )


# Accepted source headers for each canonical column, in priority order.
HEADER_ALIASES = {
    "session_id": (*_parameter_aliases("session_id"), "Session ID"),
    "event_name": ("event_name", "Event name", "eventName", "eventName.x"),
    "variant": (*_parameter_aliases("variant"), "User property: variant"),
    "persona": _parameter_aliases("persona"),
    "run_label": (*_parameter_aliases("run_label"), "User property: run_label"),
    "data_source": (*_parameter_aliases("data_source"), "User property: data_source"),
    "session_duration": (
        *_parameter_aliases("session_duration"),
        *_parameter_aliases("session_duration_seconds"),
    ),
    "num_events": (
        *_parameter_aliases("num_events"),
        *_parameter_aliases("event_count"),
    ),
    "first_key_action_taken": _parameter_aliases("first_key_action_taken"),
    "task_completed": _parameter_aliases("task_completed"),
}

# Defaults for canonical columns missing from the export; unlisted columns default to null.
MISSING_COLUMN_DEFAULTS = {
    "data_source": REAL_USER,
    "first_key_action_taken": "FALSE",
    "task_completed": "FALSE",
}


def resolve_headers(export: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns and the ten canonical string columns.

    Each canonical column uses its highest-priority header present in the export. Headers are resolved
    per column, not per row: missing values are not filled from a lower-priority header.
    """
    # Headers may be duplicated or differ only in case, so select columns by position.
    positional_names = [f"column_{index}" for index in range(len(export.columns))]
    header_to_col = dict(reversed(list(zip(export.columns, positional_names))))
    resolved_cols = [col(header_to_col[name]).alias(name) for name in keep]
    for name, aliases in HEADER_ALIASES.items():
        candidates = (
            col(header_to_col[alias]) for alias in aliases if alias in header_to_col
        )
        resolved_cols.append(
            next(candidates, lit(MISSING_COLUMN_DEFAULTS.get(name)))
            .cast("string")
            .alias(name)
        )
    return export.toDF(*positional_names).select(*resolved_cols)


def normalize_events(export: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop rows without a session id and normalize names, numeric measures and flags.

    A flag is true if its parameter is set or the row is the corresponding milestone event.
    """
    event_name = col("event_name")
    typed_cols = {
        "event_name": normalize_event_name(event_name),
        **{measure: to_number(col(measure)) for measure in MEASURES},
        **{
            flag: to_flag(col(flag)) | matches_event_name(event_name, event)
            for flag, event in OUTCOME_EVENTS.items()
        },
    }
    return (
        resolve_headers(export, keep)
        .filter(~is_blank(col("session_id")))
        .withColumns(typed_cols)
    )


def require_sessions(events: DataFrame) -> DataFrame:
    """Return the output of ``normalize_events`` unchanged, or raise ``InputError`` if no row had a session id."""
    if events.isEmpty():
        raise InputError(
            "The analytics export holds no session id. "
            f"Export one of the columns {list(HEADER_ALIASES['session_id'])}."
        )
    return events


def summarize_export(events: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Aggregate the output of ``normalize_events`` to one row per session, ordering events by ``order_cols``.

    Labels take their last valid value. Browsers report cumulative counters, so measures take their
    maximum. If a session reported no event count, its row count is used instead.
    """
    sort_key = (
        struct(*map(column, order_cols))
        if len(order_cols) > 1
        else column(order_cols[0])
    )
    latest_labels = {
        label: last_valid_label(col(label), sort_key)
        for label in ("variant", "persona", "run_label", "data_source")
    }
    return events.groupBy("session_id").agg(
        upper(null_as_empty(latest_labels["variant"])).alias("variant"),
        latest_labels["persona"].alias("persona"),
        null_as_empty(latest_labels["run_label"]).alias("run_label"),
        normalize_data_source(latest_labels["data_source"], REAL_USER).alias(
            "data_source"
        ),
        *(any_true(col(outcome)).alias(outcome) for outcome in OUTCOMES),
        F.max("session_duration").alias("session_duration"),
        coalesce(to_count(F.max("num_events")), count("*")).alias("num_events"),
    )
