"""DuckDB reference SQL for the event queries."""

from splitframe.queries.common_sql import (
    KEY_ACTIONS,
    TASK_STEPS,
    for_each_column,
    event_name,
    words,
)

FIRST_KEY_ACTIONS = f"""
SELECT * FROM ui_actions WHERE action_name IN {KEY_ACTIONS}
QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY action_id) = 1"""

# Keep the first occurrence of each step per visit; the third distinct step completes the task.
COMPLETING_ACTIONS = f"""
SELECT * FROM (
    SELECT * FROM ui_actions WHERE action_name IN {TASK_STEPS}
    QUALIFY row_number() OVER (PARTITION BY visit_id, action_name ORDER BY action_id) = 1
)
QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY action_id) = 3"""

FIRST_KEY_ACTION = f"""
SELECT visit_id, action_id, acted_at, tab_name,
    CASE WHEN action_name = 'cleaning_applied' OR action_value IS NULL THEN action_name
        WHEN action_name = 'eda_generated' AND starts_with(action_value, 'plot_type=')
            THEN action_name || ':' || split_part(substr(action_value, 11), ';', 1)
        ELSE action_name || ':' || action_value END AS event_value
FROM ({FIRST_KEY_ACTIONS})"""

TASK_COMPLETION = f"""
SELECT visit_id, action_id, acted_at, action_name, tab_name,
    'dataset_loaded+cleaning+feature_engineering+eda' AS event_value
FROM ({COMPLETING_ACTIONS})"""

WRITE_SESSION_LOG = f"""
WITH connected AS MATERIALIZED (
    SELECT action_id, visit_id, acted_at, action_name,
        last_value(nullif(tab_name, '') IGNORE NULLS) OVER (PARTITION BY visit_id ORDER BY action_id) AS tab
    FROM (SELECT DISTINCT * FROM ui_actions)
    QUALIFY action_id <= coalesce(
        min(action_id) FILTER (action_name = 'disconnect') OVER (PARTITION BY visit_id), action_id
    )
),
events AS (
    SELECT *, 0 AS turn, if(action_name = 'disconnect', 'session_end', action_name) AS event_name
    FROM connected WHERE action_name IN {KEY_ACTIONS} OR action_name IN ('landing_view', 'disconnect')
    UNION ALL
    SELECT *, 1, 'first_key_action' FROM connected SEMI JOIN ({FIRST_KEY_ACTIONS}) USING (action_id)
    UNION ALL
    SELECT *, 2, 'task_completed' FROM connected SEMI JOIN ({COMPLETING_ACTIONS}) USING (action_id)
    UNION ALL
    SELECT NULL, visit_id, opened_at, NULL, NULL, 0, 'session_start' FROM visits
)
SELECT visit_id,
    row_number() OVER (PARTITION BY visit_id ORDER BY action_id NULLS FIRST, turn) AS event_count,
    date_trunc('second', acted_at) AS logged_at, event_name, coalesce(tab, 'Guide') AS tab_name,
    CASE WHEN event_name = 'session_end'
        THEN round((epoch_us(acted_at) - epoch_us(opened_at)) * 0.000001, 2)::DOUBLE END AS duration_seconds
FROM events JOIN visits USING (visit_id)"""

_EVENT_COUNT = "row_number() OVER (PARTITION BY session_id ORDER BY log_seq)"

NUMBER_EVENTS = f"""
SELECT log_seq, session_id, event_name, {_EVENT_COUNT} AS event_count FROM event_log WHERE session_id <> ''"""


def _event_params_sql(*extra_columns: str) -> str:
    return _non_empty_map_sql(
        "session_id", "variant", "run_label", "data_source", "tab_name", *extra_columns
    )


def _non_empty_map_sql(*columns: str) -> str:
    return f"""map_from_entries([e FOR e IN [{for_each_column("struct_pack(k := '@', v := @)", columns)}] IF e.v <> ''])"""


EVENT_PAYLOADS = f"""
SELECT log_seq, {event_name("event_name")} AS analytics_name, {_event_params_sql("event_value", "event_count")} AS params
FROM (SELECT *, CASE WHEN session_id <> '' THEN {_EVENT_COUNT}::VARCHAR END AS event_count FROM event_log)"""


def _page_context_sql(log_table: str) -> str:
    return f"""
SELECT *, lag(tab_name, 1, 'Guide') OVER (PARTITION BY session_id ORDER BY log_seq) AS previous_tab,
    'variant-' || lower(coalesce(variant, '')) AS page_variant,
    left(coalesce(nullif({words("tab_name", "-")}, ''), 'guide'), 60) AS page_tab,
    '/' || page_variant || '/' || page_tab AS page_path
FROM {log_table} WHERE session_id <> '' AND tab_name <> ''"""


TAB_TRANSITIONS = f"""
SELECT log_seq, session_id, previous_tab, tab_name, page_path
FROM ({_page_context_sql("event_log")}) WHERE tab_name <> previous_tab"""

NAVIGATION_PAYLOADS = f"""
WITH started AS (
    SELECT * REPLACE (if(event_name = 'session_start', coalesce(nullif(tab_name, ''), 'Guide'), tab_name) AS tab_name)
    FROM event_log
),
moves AS (
    SELECT *, page_path AS page_location, page_path AS virtual_page, tab_name AS current_tab,
        'App ' || coalesce(variant, '') || ' | ' || tab_name AS page_title,
        CASE WHEN event_name = 'session_start' AND starts_with(event_value, 'assignment_mode=')
            THEN split_part(substr(event_value, 17), ';', 1) END AS assignment_mode
    FROM ({_page_context_sql("started")}) WHERE tab_name <> previous_tab OR event_name = 'session_start'
),
sent AS (
    SELECT *, 'page_view' AS analytics_name, {_event_params_sql("page_title", "page_location", "page_path")} AS params FROM moves
    UNION ALL
    SELECT *, 'experiment_assignment', {_event_params_sql("assignment_mode", "virtual_page", "page_variant", "page_tab")}
    FROM moves
    UNION ALL
    SELECT *, 'tab_view', {_event_params_sql("previous_tab")} FROM moves WHERE tab_name <> previous_tab
)
SELECT log_seq, analytics_name, params,
    {_non_empty_map_sql("variant", "run_label", "data_source", "current_tab")} AS user_properties
FROM sent"""
