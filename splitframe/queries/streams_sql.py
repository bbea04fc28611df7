"""DuckDB reference SQL for the final results of the streaming queries, computed over the full tables."""

from splitframe.queries.common_sql import (
    DURATION,
    KEY_ACTIONS,
    TASK_STEPS,
    for_each_column,
    source,
)
from splitframe.queries.events_sql import COMPLETING_ACTIONS, FIRST_KEY_ACTIONS

STREAM_EVENT_LOG = f"""
SELECT * REPLACE (
    {for_each_column("coalesce(@, '') AS @", ("variant", "run_label", "event_value", "tab_name"))},
    {source("data_source")} AS data_source
) FROM event_log"""

STREAM_SESSION_SUMMARY = f"""
SELECT session_id, coalesce(variant, '') AS variant, NULL::VARCHAR AS persona,
    coalesce(run_label, '') AS run_label, {source("data_source")} AS data_source,
    bool_or(event_name = 'first_key_action') OVER so_far AS first_key_action_taken,
    bool_or(event_name = 'task_completed') OVER so_far AS task_completed,
    {DURATION} AS session_duration, count(*) OVER so_far AS num_events
FROM event_log WHERE session_id <> ''
WINDOW so_far AS (PARTITION BY session_id ORDER BY log_seq)
QUALIFY event_name = 'session_end' AND count(*) FILTER (event_name = 'session_end') OVER so_far = 1"""

_LAST_NON_EMPTY = "coalesce(arg_max(@, log_seq) FILTER (@ <> ''), '')"

STREAM_IDLE_SUMMARIES = f"""
WITH paused AS (
    SELECT *, coalesce(epoch_us(logged_at) - epoch_us(lag(logged_at) OVER in_time) > 1800e6, true) AS opens
    FROM event_log WHERE session_id <> '' WINDOW in_time AS (PARTITION BY session_id ORDER BY logged_at)
),
cut AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY session_id ORDER BY logged_at) AS stretch FROM paused)
SELECT session_id, min(logged_at) AS started_at, max(logged_at) AS last_seen_at,
    bool_or(event_name = 'session_end') AS has_end, {for_each_column(_LAST_NON_EMPTY + " AS @", ("variant", "run_label"))},
    {source(for_each_column(_LAST_NON_EMPTY, ["data_source"]))} AS data_source,
    bool_or(event_name = 'first_key_action') AS first_key_action_taken,
    bool_or(event_name = 'task_completed') AS task_completed,
    if(has_end, first({DURATION} ORDER BY log_seq) FILTER (event_name = 'session_end'),
        (epoch_us(last_seen_at) - epoch_us(started_at)) / 1e6) AS session_duration,
    count(*) AS num_events
FROM cut GROUP BY session_id, stretch"""

STREAM_VARIANT_SCOREBOARD = """
SELECT coalesce(run_label, '') AS run_label, variant, count(DISTINCT session_id) AS n_sessions,
    count(DISTINCT session_id) FILTER (event_name = 'first_key_action') AS n_first_key_action,
    count(DISTINCT session_id) FILTER (event_name = 'task_completed') AS n_task_completed,
    count(*) AS n_events, n_first_key_action / n_sessions AS first_key_action_rate,
    n_task_completed / n_sessions AS task_completed_rate
FROM event_log WHERE session_id <> '' AND variant IN ('A', 'B') GROUP BY 1, 2"""

STREAM_MILESTONES = f"""
SELECT visit_id, 'first_key_action' AS milestone, action_id, acted_at, action_name FROM ({FIRST_KEY_ACTIONS})
UNION ALL
SELECT visit_id, 'task_completed', action_id, acted_at, action_name FROM ({COMPLETING_ACTIONS})"""


def _first_action_sql(action_names: str) -> str:
    return f"""
SELECT *, epoch_us(acted_at) - epoch_us(opened_at) AS micros
FROM ui_actions JOIN visits USING (visit_id) WHERE action_name IN ({action_names})
QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY action_id) = 1"""


STREAM_HEARTBEATS = f"""
SELECT visit_id, heartbeat_index, opened_at + to_seconds(10 * heartbeat_index) AS beat_at,
    10 * heartbeat_index AS elapsed_seconds
FROM (
    SELECT *, unnest(generate_series(1, micros // 10000000)) AS heartbeat_index
    FROM ({_first_action_sql("'hidden', 'pagehide', 'disconnect'")})
)"""

STREAM_EXIT_SUMMARIES = f"""
SELECT e.visit_id, e.action_name AS exit_reason,
    floor((micros + 500000) / 1e6)::BIGINT AS session_duration_seconds,
    count(*) FILTER (a.action_name IN {KEY_ACTIONS}) > 0 AS first_key_action_taken,
    count(DISTINCT a.action_name) FILTER (a.action_name IN {TASK_STEPS}) = 3 AS task_completed,
    1 + first_key_action_taken::INTEGER + task_completed::INTEGER
        + count(DISTINCT a.action_id) FILTER (a.action_name IN {KEY_ACTIONS} OR a.action_name = 'landing_view')
        AS num_events
FROM ({_first_action_sql("'hidden', 'pagehide'")}) e
LEFT JOIN ui_actions a ON a.visit_id = e.visit_id AND a.action_id < e.action_id
GROUP BY 1, 2, 3"""
