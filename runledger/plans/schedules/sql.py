"""DuckDB SQL equivalents of the schedule reports."""

_DUE_DAYS = """
due AS (
    SELECT *, unnest(generate_series(greatest(start_date, DATE '2019-03-20'), last_due, INTERVAL 1 DAY))::DATE AS ds
    FROM (SELECT *, least(end_date, DATE '2019-04-17') AS last_due FROM workflows WHERE schedule = '@daily')
)"""

DAILY_COMMANDS = f"""
WITH {_DUE_DAYS}
SELECT workflow_id, ds, ds + 7 AS ds_plus_7,
       repeat(concat('echo "', ds, '"\necho "', ds + 7, '"\necho "', params['my_param'], '"\n'), 5) AS command
FROM due WHERE NOT is_paused AND (catchup IS NOT FALSE OR ds = last_due)
"""

MISSED_SCHEDULE_RANGES = f"""
WITH {_DUE_DAYS}, missed AS (
    SELECT *, ds - (row_number() OVER (PARTITION BY workflow_id ORDER BY ds))::INT AS stretch
    FROM due WHERE NOT EXISTS (
        SELECT 1 FROM workflow_runs r WHERE r.workflow_id = due.workflow_id AND r.logical_ts = due.ds::TIMESTAMP)
)
SELECT workflow_id, min(ds) AS first_day, max(ds) AS last_day, count(*)::INT AS day_count, is_paused
FROM missed GROUP BY workflow_id, is_paused, stretch
"""

RUN_DATE_COLUMNS = """
SELECT run_id, logical_ts, logical_ts::DATE AS ds, logical_ts::DATE + 7 AS shifted_ds,
       replace(strftime(logical_ts, '%Y-%m-%d_%H:%M:%S.%f'), '.000000', '') AS time_label
FROM workflow_runs
"""

JOB_DATE_ARGUMENTS = """
WITH dated AS (
    SELECT run_id, logical_ts, job_pos,
           CASE WHEN regexp_full_match(args[1] || '/' || args[2] || '/' || args[3], '[0-9]{1,4}/[0-9]{1,4}/[0-9]{1,4}')
                     AND try_cast(args[1] AS INT) > 0
                THEN try_cast(printf('%04d-%02d-%02d', args[1]::INT, args[2]::INT, args[3]::INT) AS DATE) END AS arg_day
    FROM (SELECT run_id, logical_ts, unnest(jobs).args AS args, (generate_subscripts(jobs, 1) - 1)::INT AS job_pos
          FROM workflow_runs)
    WHERE regexp_full_match(args[1], '[0-9]+')
)
SELECT run_id, job_pos, arg_day, (logical_ts::DATE - arg_day)::INT AS days_behind,
       CASE WHEN arg_day IS NULL THEN 'invalid' WHEN days_behind = 0 THEN 'match' ELSE 'other_day' END AS status
FROM dated
"""
