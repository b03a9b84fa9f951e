"""DuckDB SQL queries that compute the expected output of the monitoring jobs from the input tables."""

UPCOMING_RUNS = """
    SELECT run_id, date_diff('second', TIMESTAMP '2024-03-31 12:00:00', scheduled_time) AS next_run,
        scheduled_time, TIMESTAMP '2024-03-31 12:00:00' AS checked_at, task_name, run_state
    FROM task_history WHERE run_state = 'SCHEDULED'
    ORDER BY completed_time DESC NULLS LAST, run_id
"""

RECENT_RUNS = """
    SELECT * FROM task_history WHERE scheduled_time >= '2024-03-31 11:00:00'
    ORDER BY scheduled_time DESC, run_id DESC LIMIT 10
"""

RECENT_LOGS = """
    SELECT log_scope, record_type, log_value, resource_attributes, logged_at FROM event_logs
    ORDER BY logged_at DESC, log_scope, record_type, log_value, resource_attributes LIMIT 10
"""

PDF_LOGS = """
    SELECT logged_at, run_id, severity, log_value FROM event_logs
    WHERE record_type = 'LOG' AND log_value ILIKE '%pdf%'
"""

DAILY_RELIABILITY = """
    SELECT task_name, scheduled_time::DATE AS run_date, count(*) AS runs,
        count(*) FILTER (run_state = 'SUCCEEDED') AS succeeded,
        count(*) FILTER (run_state = 'FAILED') AS failed,
        count(*) FILTER (run_state = 'SKIPPED') AS skipped,
        avg(seconds) FILTER (run_state = 'SUCCEEDED') AS mean_seconds,
        max(seconds) FILTER (run_state = 'SUCCEEDED') AS max_seconds
    FROM (SELECT *, (epoch_us(completed_time) - epoch_us(started_time)) / 1e6 AS seconds FROM task_history)
    WHERE run_state <> 'SCHEDULED'
    GROUP BY ALL
"""

FAILED_RUN_LOGS = """
    WITH last_errors AS (
        SELECT * FROM event_logs WHERE severity = 'ERROR'
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, log_value DESC NULLS LAST) = 1)
    SELECT t.run_id, task_name, error_message,
        (SELECT count(*) FROM event_logs l WHERE l.run_id = t.run_id) AS log_rows,
        (SELECT count(*) FROM event_logs l WHERE l.run_id = t.run_id AND l.severity = 'ERROR') AS error_rows,
        logged_at AS last_error_at, log_value AS last_error
    FROM task_history t LEFT JOIN last_errors e ON e.run_id = t.run_id
    WHERE run_state = 'FAILED'
"""

RUN_CHAINS = """
    WITH RECURSIVE chains AS (
        SELECT run_id, run_id AS root_run_id, 0 AS depth, after_run_id IS NOT NULL AS broken,
            scheduled_time AS root_time
        FROM task_history t WHERE NOT EXISTS (SELECT 1 FROM task_history p WHERE p.run_id = t.after_run_id)
        UNION ALL
        SELECT t.run_id, root_run_id, depth + 1, broken, root_time
        FROM task_history t JOIN chains c ON t.after_run_id = c.run_id)
    SELECT run_id, root_run_id, depth, broken,
        epoch_us(completed_time) // 1000 - epoch_us(root_time) // 1000 AS elapsed_ms
    FROM task_history LEFT JOIN chains USING (run_id)
"""

FAILED_RUNS = "SELECT * FROM task_history WHERE run_state = 'FAILED'"

FAILED_MERGE_RUNS = f"{FAILED_RUNS} AND contains(lower(task_name), 'merge')"

OVERDUE_RUNS = """
    SELECT run_id, task_name, scheduled_time FROM task_history
    WHERE run_state = 'SCHEDULED' AND epoch_us(scheduled_time) < epoch_us(now())
"""

RUN_DEADLINES = """
    SELECT run_id, scheduled_time + INTERVAL 1 HOUR AS deadline, completed_time <= deadline AS met FROM task_history
"""

RUN_DURATIONS = """
    SELECT run_id, task_name, date_diff('millisecond', scheduled_time, started_time) AS waited_ms,
        date_diff('second', started_time, completed_time) AS ran_seconds
    FROM task_history
"""

SLOWEST_RUNS = f"{RUN_DURATIONS} ORDER BY ran_seconds DESC NULLS LAST, run_id LIMIT 10"

ERROR_LOGS = "SELECT * FROM event_logs WHERE severity = 'ERROR'"

LOG_VOLUME_DAILY = "SELECT logged_at::DATE AS log_date, severity, count(*) AS records FROM event_logs GROUP BY ALL"
