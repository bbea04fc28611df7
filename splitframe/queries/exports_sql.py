"""DuckDB reference SQL for the queries over the flat analytics export."""

from splitframe.queries.common_sql import (
    event_name,
    flag,
    number,
    source,
    trim_sql,
    whole,
    words,
)


def _last_label_sql(column: str) -> str:
    return f"last({column} ORDER BY export_seq) FILTER ({trim_sql(column)} <> '' AND {column} <> 'NA')"


def _forward_fill_sql(column: str) -> str:
    return f"last_value(nullif({column}, '') IGNORE NULLS) OVER so_far"


_NORMALIZED_EVENT_NAME = words("event_name", "_")

NORMALIZE_ANALYTICS_EVENTS = f"""
SELECT export_seq, session_id, {event_name("event_name")} AS event_name, variant, persona, run_label,
    data_source, {number("session_duration_seconds")} AS session_duration,
    {number("num_events")} AS num_events,
    {flag("first_key_action_taken")} OR {_NORMALIZED_EVENT_NAME} = 'first_key_action' AS first_key_action_taken,
    {flag("task_completed")} OR {_NORMALIZED_EVENT_NAME} = 'task_completed' AS task_completed
FROM analytics_events WHERE {trim_sql("session_id")} <> ''"""

CARRY_SESSION_CONTEXT = f"""
SELECT export_seq, session_id, {_forward_fill_sql("variant")} AS variant, {_forward_fill_sql("run_label")} AS run_label,
    {_forward_fill_sql("data_source")} AS data_source, coalesce({_forward_fill_sql("tab_name")}, 'Guide') AS tab_name,
    coalesce({_forward_fill_sql("persona")}, 'NA') AS persona,
    bool_or({_NORMALIZED_EVENT_NAME} = 'first_key_action') OVER so_far AS first_key_action_taken,
    bool_or({_NORMALIZED_EVENT_NAME} = 'task_completed') OVER so_far AS task_completed
FROM analytics_events WHERE {trim_sql("session_id")} <> ''
WINDOW so_far AS (PARTITION BY session_id ORDER BY export_seq)"""

PREPARE_ANALYTICS_EXPORT = f"""
SELECT session_id, upper(coalesce({_last_label_sql("variant")}, '')) AS variant,
    {_last_label_sql("persona")} AS persona, coalesce({_last_label_sql("run_label")}, '') AS run_label,
    {source(f"coalesce({_last_label_sql('data_source')}, 'real_user')")} AS data_source,
    bool_or(first_key_action_taken) AS first_key_action_taken, bool_or(task_completed) AS task_completed,
    max(session_duration) AS session_duration,
    coalesce({whole("max(num_events)")}, count(*)) AS num_events
FROM ({NORMALIZE_ANALYTICS_EVENTS}) GROUP BY session_id"""

RECONCILE_LOG_AND_EXPORT = f"""
WITH logged AS (
    SELECT session_id, coalesce(last(variant ORDER BY log_seq) FILTER (variant <> ''), '') AS variant,
        bool_or(event_name = 'first_key_action') AS first_key_action_taken,
        bool_or(event_name = 'task_completed') AS task_completed, count(*) AS num_events
    FROM event_log WHERE session_id <> '' AND {source("data_source")} = 'real_user' GROUP BY session_id
)
SELECT session_id,
    CASE WHEN l.session_id IS NULL THEN 'export_only' WHEN e.session_id IS NULL THEN 'log_only'
        ELSE 'both' END AS presence,
    l.variant = e.variant AS same_variant,
    l.first_key_action_taken = e.first_key_action_taken AS same_first_key_action,
    l.task_completed = e.task_completed AS same_task_completed,
    l.num_events AS log_events, e.num_events AS export_events
FROM logged l FULL JOIN ({PREPARE_ANALYTICS_EXPORT}) e USING (session_id)"""
