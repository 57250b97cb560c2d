"""DuckDB SQL versions of the task graph reports."""

_EDGES = "edges AS MATERIALIZED (SELECT DISTINCT * FROM task_edges)"

# A shortest path cannot be longer than the workflow's size, so capping hops there terminates recursion on cycles.
_PATHS = f"""
{_EDGES}, sizes AS (SELECT workflow_id, count(DISTINCT src_task) AS size FROM edges GROUP BY workflow_id), paths AS (
    SELECT workflow_id, size, src_task AS origin, dst_task AS node, 1 AS hops FROM edges JOIN sizes USING (workflow_id)
    UNION
    SELECT workflow_id, size, origin, dst_task, hops + 1
    FROM paths JOIN edges USING (workflow_id) WHERE src_task = node AND hops < size
)"""

DOWNSTREAM_TASKS = f"""
WITH RECURSIVE {_PATHS}
SELECT workflow_id, origin AS task_id, node AS downstream_task, min(hops) AS hops
FROM paths WHERE origin <> node GROUP BY ALL
"""

TASK_CYCLES = f"""
WITH RECURSIVE {_PATHS}, mutual AS (
    SELECT workflow_id, origin, node FROM paths INTERSECT SELECT workflow_id, node, origin FROM paths
)
SELECT workflow_id, origin AS task_id, min(node) AS group_task, count(*)::INT AS group_size FROM mutual GROUP BY ALL
"""

TASK_LEVELS = f"""
WITH RECURSIVE {_PATHS}, arrivals AS (
    SELECT workflow_id, node AS task_id, max(hops) AS longest, bool_or(on_cycle) AS is_stuck
    FROM (SELECT *, bool_or(origin = node) OVER (PARTITION BY workflow_id, origin) AS on_cycle FROM paths) GROUP BY ALL
)
SELECT workflow_id, task_id, CASE WHEN is_stuck IS NOT TRUE THEN coalesce(longest, 0) END AS level,
       is_stuck IS NOT TRUE AS runnable
FROM (SELECT DISTINCT workflow_id, unnest([src_task, dst_task]) AS task_id FROM edges)
LEFT JOIN arrivals USING (workflow_id, task_id)
"""

DEPENDENCY_WAITS = f"""
WITH {_EDGES}, links AS (
    SELECT t.run_id, t.task_id, t.started_at, src_task, min(u.ended_at) AS met_at
    FROM (SELECT run_id, task_id, min(started_at) AS started_at FROM task_attempts GROUP BY ALL) t
    JOIN workflow_runs r USING (run_id)
    JOIN edges e ON e.workflow_id = r.workflow_id AND dst_task = t.task_id AND src_task <> dst_task
    LEFT JOIN task_attempts u
           ON u.run_id = t.run_id AND u.task_id = src_task AND u.state = 'success' AND u.ended_at <= t.started_at
    GROUP BY ALL
)
SELECT run_id, task_id, started_at, count(*)::INT AS upstream_count, (count(*) - count(met_at))::INT AS unmet_count,
       CASE WHEN unmet_count = 0 THEN (epoch_us(started_at) - epoch_us(max(met_at))) / 1e6 END AS wait_seconds
FROM links GROUP BY run_id, task_id, started_at
"""

BLOCKED_TASKS = f"""
WITH RECURSIVE {_EDGES}, tasks AS (
    SELECT run_id, task_id, last(state ORDER BY started_at, attempt_id) AS state FROM task_attempts GROUP BY ALL
), open_edges AS MATERIALIZED (
    SELECT r.run_id, src_task, dst_task, count(*) OVER (PARTITION BY r.run_id) AS size
    FROM workflow_runs r JOIN edges USING (workflow_id)
    ANTI JOIN tasks t ON t.run_id = r.run_id AND t.task_id = dst_task
), held AS (
    SELECT run_id, task_id AS cause, task_id, 0 AS steps FROM tasks WHERE state = 'failed'
    UNION
    SELECT run_id, cause, dst_task, steps + 1
    FROM held JOIN open_edges USING (run_id) WHERE src_task = task_id AND steps < size
)
SELECT run_id, task_id, first(cause ORDER BY steps, cause) AS cause_task, min(steps) AS hops,
       count(DISTINCT cause)::INT AS cause_count
FROM held WHERE steps > 0 GROUP BY ALL
"""

CRITICAL_PATHS = f"""
WITH RECURSIVE {_EDGES}, tasks AS MATERIALIZED (
    SELECT run_id, r.workflow_id, r.started_at, task_id, max(ended_at) AS finished_at
    FROM task_attempts JOIN workflow_runs r USING (run_id) WHERE ended_at IS NOT NULL GROUP BY ALL
), parents AS MATERIALIZED (
    SELECT t.run_id, t.task_id, first(u.task_id ORDER BY u.finished_at DESC, u.task_id) AS parent
    FROM tasks t JOIN edges e ON e.workflow_id = t.workflow_id AND dst_task = t.task_id
    JOIN tasks u ON u.run_id = t.run_id AND u.task_id = src_task AND u.finished_at < t.finished_at GROUP BY ALL
), visited AS (
    SELECT run_id, first(task_id ORDER BY finished_at DESC, task_id) AS task_id FROM tasks GROUP BY run_id
    UNION ALL
    SELECT run_id, parent FROM visited JOIN parents USING (run_id, task_id)
)
SELECT run_id, (row_number() OVER run - 1)::INT AS pos, task_id, finished_at,
       (epoch_us(finished_at) - epoch_us(lag(finished_at, 1, started_at) OVER run)) / 1e6 AS added_seconds
FROM visited JOIN tasks USING (run_id, task_id) WINDOW run AS (PARTITION BY run_id ORDER BY finished_at)
"""
