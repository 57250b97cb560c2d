"""DuckDB SQL equivalents of the task attempt reports."""

_CLASSIFIED_RUNS = """
judged AS (
    SELECT run_id, r.workflow_id, r.started_at,
           CASE WHEN count(*) FILTER (state = 'failed') > 0 THEN 'failed'
                WHEN count(*) FILTER (state = 'success') = count(*) THEN 'succeeded' ELSE 'open' END AS outcome
    FROM workflow_runs r
    LEFT JOIN (SELECT run_id, last(state ORDER BY started_at, attempt_id) AS state
               FROM task_attempts GROUP BY run_id, task_id) USING (run_id)
    GROUP BY ALL
)"""

_TIMED = "timed AS (SELECT *, epoch_us(ended_at) - epoch_us(started_at) AS micros FROM task_attempts WHERE micros >= 0)"

ATTEMPTS_WITH_CLUSTER_RESULT = """
SELECT attempt_id, run_id, a.task_id, result_id, result_values
FROM task_attempts a LEFT JOIN (
    SELECT * FROM task_results WHERE task_id = 'create_cluster' AND result_key = 'return_value'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY written_at DESC, result_id DESC) = 1) USING (run_id)
"""

ATTEMPT_EDGES = """
SELECT run_id, (row_number() OVER run - 1)::INT AS pos, lag(attempt_id) OVER run AS src_attempt_id,
       lag(task_id) OVER run AS src_task, attempt_id AS dst_attempt_id, task_id AS dst_task
FROM task_attempts WINDOW run AS (PARTITION BY run_id ORDER BY started_at, attempt_id) QUALIFY pos > 0
"""

RETRY_AUDIT = """
SELECT attempt_id, run_id, task_id, (row_number() OVER task)::INT AS try_number,
       (epoch_us(started_at) - epoch_us(lag(coalesce(ended_at, started_at)) OVER task)) / 1e6 AS gap_seconds,
       try_number > coalesce(retries, 1)::BIGINT + 1 AS over_limit, coalesce(gap_seconds < 300, false) AS too_soon
FROM task_attempts WINDOW task AS (PARTITION BY run_id, task_id ORDER BY started_at, attempt_id)
"""

PICKED_ATTEMPTS = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY workflow_id, task_id ORDER BY started_at, attempt_id) - 1 AS i,
           count(*) OVER (PARTITION BY workflow_id, task_id) AS n
    FROM task_attempts
)
SELECT * FROM (SELECT workflow_id, task_id, unnest([i, i - n])::INT AS pick_index, attempt_id, run_id, started_at, state
               FROM numbered)
WHERE pick_index IN (0, -1, -2)
"""

ACTIVITY = """
SELECT 0 AS segment, attempt_id AS source_id, run_id, started_at AS ts, task_id AS label FROM task_attempts
UNION ALL SELECT 1, result_id, run_id, written_at, task_id FROM task_results
UNION ALL SELECT 2, upload_id, run_id, ts, bucket FROM upload_requests
UNION ALL SELECT 3, poll_id, run_id, ts, step_id FROM step_polls
"""

SUCCESS_RATES = f"""
WITH {_CLASSIFIED_RUNS}
SELECT workflow_id, ds, count(*) FILTER (started_at::DATE = ds AND outcome = 'succeeded') AS succeeded_runs,
       count(*) FILTER (started_at::DATE = ds AND outcome = 'failed') AS failed_runs,
       count(*) FILTER (started_at::DATE = ds AND outcome = 'open') AS open_runs,
       avg((outcome = 'succeeded')::INT) FILTER (outcome <> 'open') AS success_rate_7d
FROM (SELECT DISTINCT workflow_id, started_at::DATE AS ds FROM judged) JOIN judged USING (workflow_id)
WHERE started_at::DATE BETWEEN ds - 6 AND ds GROUP BY ALL
"""

FAILURE_STREAKS = f"""
WITH {_CLASSIFIED_RUNS}, numbered AS (
    SELECT *, row_number() OVER history AS n, lead(started_at) OVER history AS next_start,
           n - row_number() OVER (PARTITION BY workflow_id, outcome ORDER BY started_at, run_id) AS streak
    FROM judged WHERE outcome <> 'open' WINDOW history AS (PARTITION BY workflow_id ORDER BY started_at, run_id)
)
SELECT workflow_id, first(run_id ORDER BY n) AS first_run_id, min(started_at) AS began_at, count(*) AS run_count,
       last(next_start ORDER BY n) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(began_at)) / 1e6 AS recovery_seconds
FROM numbered WHERE outcome = 'failed' GROUP BY workflow_id, streak
"""

_PEAKS = """
WITH instants AS (
    SELECT workflow_id, moment, epoch_us(lead(moment) OVER timeline) - epoch_us(moment) AS micros,
           (sum(sum(step)) OVER timeline)::BIGINT AS active
    FROM (SELECT workflow_id, unnest([started_at, ended_at]) AS moment, unnest([1, -1]) AS step
          FROM {intervals} WHERE ended_at > started_at)
    GROUP BY workflow_id, moment WINDOW timeline AS (PARTITION BY workflow_id ORDER BY moment)
)
SELECT workflow_id, max(active) AS {peak}, first(moment ORDER BY active DESC, moment) AS peak_at,
       coalesce(sum(micros) FILTER (active > 16), 0) / 1e6 AS seconds_over_limit
FROM instants GROUP BY workflow_id
"""

CONCURRENCY_PEAKS = _PEAKS.format(intervals="task_attempts", peak="peak_tasks")

ACTIVE_RUN_PEAKS = _PEAKS.format(
    intervals="""(
        SELECT run_id, r.workflow_id, r.started_at, greatest(max(a.started_at), max(a.ended_at)) AS ended_at
        FROM workflow_runs r JOIN task_attempts a USING (run_id) GROUP BY ALL)""",
    peak="peak_runs",
)

HOURLY_CONCURRENCY = """
WITH pieces AS (
    SELECT hour_start, greatest(started_at, hour_start) AS since, least(ended_at, hour_start + INTERVAL 1 HOUR) AS until
    FROM (SELECT *, unnest(range(date_trunc('hour', started_at), ended_at, INTERVAL 1 HOUR)) AS hour_start
          FROM task_attempts WHERE ended_at > started_at)
), instants AS (
    SELECT hour_start, epoch_us(lead(moment) OVER timeline) - epoch_us(moment) AS micros,
           (sum(sum(step)) OVER timeline)::BIGINT AS active
    FROM (SELECT hour_start, unnest([since, until]) AS moment, unnest([1, -1]) AS step FROM pieces)
    GROUP BY hour_start, moment WINDOW timeline AS (PARTITION BY hour_start ORDER BY moment)
)
SELECT hour_start, max(active) AS peak_tasks, sum(active * micros) / 3600e6 AS mean_tasks,
       coalesce(sum(micros) FILTER (active > 32), 0) / 1e6 AS seconds_over_limit
FROM instants GROUP BY hour_start
"""

SLOWEST_TASKS = f"""
WITH {_TIMED}
SELECT ds, (row_number() OVER (PARTITION BY ds ORDER BY total DESC, workflow_id, task_id))::INT AS day_rank,
       workflow_id, task_id, attempt_count, total / 1e6 AS total_seconds,
       total / nullif(sum(total) OVER (PARTITION BY ds), 0) AS day_share
FROM (SELECT started_at::DATE AS ds, workflow_id, task_id, count(*) AS attempt_count, sum(micros) AS total
      FROM timed GROUP BY ALL)
QUALIFY day_rank <= 10
"""

SORTED_DURATIONS = f"""
WITH {_TIMED}
SELECT regexp_replace(task_id, '_[0-9]+$', '') AS task_kind, list(micros / 1e6 ORDER BY micros) AS seconds
FROM timed WHERE state = 'success' GROUP BY ALL
"""

DURATION_REGRESSIONS = f"""
WITH {_TIMED}
SELECT attempt_id, workflow_id, task_id, micros / 1e6 AS duration_seconds,
       median(micros) OVER recent / 1e6 AS median_seconds,
       (count(*) OVER recent)::INT AS history_count
FROM timed WHERE state = 'success'
WINDOW recent AS (
    PARTITION BY workflow_id, task_id ORDER BY started_at, attempt_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY history_count >= 3 AND micros > 3 * median(micros) OVER recent
"""
