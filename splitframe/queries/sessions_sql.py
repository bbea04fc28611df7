"""DuckDB reference SQL for the session queries."""

from splitframe.queries.common_sql import (
    DURATION,
    KEY_ACTIONS,
    TASK_STEPS,
    flag,
    number,
    source,
    trim_sql,
    whole,
)

SESSION_METRICS = f"""
bool_or(event_name = 'first_key_action') AS first_key_action_taken,
bool_or(event_name = 'task_completed') AS task_completed,
first({DURATION} ORDER BY log_seq) FILTER (event_name = 'session_end') AS session_duration,
count(*) AS num_events"""

BUILD_SESSION_SUMMARY = f"""
SELECT session_id, variant, persona, run_label, 'simulated' AS data_source,
    coalesce(first_key_action_taken, false) AS first_key_action_taken,
    coalesce(task_completed, false) AS task_completed,
    session_duration, coalesce(num_events, 0) AS num_events
FROM (SELECT * REPLACE (coalesce(run_label, '') AS run_label) FROM session_manifest)
LEFT JOIN (
    SELECT session_id, coalesce(run_label, '') AS run_label, {SESSION_METRICS} FROM event_log GROUP BY 1, 2
) USING (session_id, run_label)"""

MERGE_SESSION_SUMMARIES = f"""
{BUILD_SESSION_SUMMARY}
UNION ALL
SELECT session_id, variant, nullif(persona, ''), run_label, 'real_user',
    {flag("first_key_action_taken")}, {flag("task_completed")},
    {number("session_duration")}, {whole(number("num_events"))}
FROM collected_summaries"""

CLOSE_SESSIONS = """
SELECT session_id,
    coalesce(last(variant ORDER BY log_seq) FILTER (variant <> ''), '') AS variant,
    coalesce(last(run_label ORDER BY log_seq) FILTER (run_label <> ''), '') AS run_label,
    coalesce(last(data_source ORDER BY log_seq) FILTER (data_source <> ''), '') AS data_source,
    coalesce(last(tab_name ORDER BY log_seq) FILTER (tab_name <> ''), 'Guide') AS tab_name,
    max(logged_at) AS ended_at,
    (epoch_us(max(logged_at)) - epoch_us(min(logged_at))) / 1e6 AS duration_seconds
FROM event_log WHERE session_id <> ''
GROUP BY session_id HAVING NOT bool_or(event_name = 'session_end')"""

REPAIRED_EVENT_LOG = f"""
SELECT * FROM event_log
UNION ALL
SELECT (SELECT max(log_seq) FROM event_log) + row_number() OVER (ORDER BY ended_at, session_id),
    session_id, variant, run_label, ended_at, 'session_end',
    'duration_seconds=' || rtrim(rtrim(printf('%.2f', duration_seconds), '0'), '.'), tab_name, data_source
FROM ({CLOSE_SESSIONS})"""

LATEST_SESSION = """
SELECT *, count(*) OVER (PARTITION BY run_label) AS n_sessions
FROM (
    SELECT coalesce(run_label, '') AS run_label, session_id, min(log_seq) AS first_log_seq
    FROM event_log WHERE session_id <> '' GROUP BY 1, 2
)
QUALIFY first_log_seq = max(first_log_seq) OVER (PARTITION BY run_label)"""

AUDIT_SESSION_LOGS = f"""
WITH sessions AS (
    SELECT session_id, count(*) AS n_events,
        count(*) FILTER (event_name = 'session_start') <> 1 AS start_count,
        count(*) FILTER (event_name = 'session_end') <> 1 AS end_count,
        count(*) FILTER (event_name = 'first_key_action')
            <> if(bool_or(event_name IN {KEY_ACTIONS}), 1, 0) AS first_key_action_count,
        count(*) FILTER (event_name = 'task_completed')
            <> if(count(DISTINCT event_name) FILTER (event_name IN {TASK_STEPS}) = 3, 1, 0)
            AS task_completed_count,
        count(DISTINCT variant) FILTER (variant IN ('A', 'B')) = 2 AS mixed_variant,
        count(DISTINCT coalesce(run_label, '')) > 1 AS mixed_run
    FROM event_log WHERE session_id <> '' GROUP BY session_id
)
SELECT session_id, issue, n_events
FROM (UNPIVOT sessions ON COLUMNS(* EXCLUDE (session_id, n_events)) INTO NAME issue VALUE broken)
WHERE broken"""

CONFORM_SOURCE_LABELS = f"""
SELECT table_name, stored_source,
    CASE WHEN stored_source = '' THEN default_source
        WHEN label IN ('real_imputed_users', 'replay') THEN label ELSE {source("label")} END AS data_source,
    count(*) AS n_rows
FROM (
    SELECT *, lower({trim_sql("stored_source")}) AS label FROM (
        SELECT 'event_log' AS table_name, coalesce(data_source, '') AS stored_source, 'simulated' AS default_source
        FROM event_log
        UNION ALL
        SELECT 'collected_summaries', coalesce(data_source, ''), 'real_user' FROM collected_summaries
    )
)
GROUP BY ALL"""
