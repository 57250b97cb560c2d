"""DuckDB SQL for model evaluation: baselines and expected output rows, excluding the predictions."""

SCORED_RUNS = """
SELECT run_id, count(*) FILTER (state = 'failed') > 0 AS failed
FROM workflow_runs r JOIN task_attempts USING (run_id)
WHERE cluster_spec IS NOT NULL AND starts_with(task_id, 'watch_step') AND r.started_at >= TIMESTAMP '2019-04-11'
GROUP BY run_id
"""

_TIMED_JOBS = """
timed AS (
    SELECT run_id, job_pos, (epoch_us(ended_at) - epoch_us(a.started_at)) / 1e6 AS actual_seconds,
           j.started_at < TIMESTAMP '2019-04-11' AS is_past
    FROM (SELECT run_id, started_at, unnest(range(len(jobs)))::INT AS job_pos FROM workflow_runs) j
    JOIN task_attempts a USING (run_id) WHERE task_id = 'watch_step_' || job_pos
    QUALIFY row_number() OVER (PARTITION BY run_id, job_pos ORDER BY a.started_at, attempt_id) = 1
        AND state = 'success' AND actual_seconds > 0
)"""

SCORED_JOBS = f"WITH {_TIMED_JOBS} SELECT run_id, job_pos, actual_seconds FROM timed WHERE NOT is_past"

PAST_MEDIAN_DURATION = (
    f"WITH {_TIMED_JOBS} SELECT median(actual_seconds) FROM timed WHERE is_past"
)

PAST_MEAN_VOLUMES = """
SELECT account_id, count(DISTINCT write_seq) / 23 AS mean_rows FROM daily_facts
WHERE ts::DATE BETWEEN DATE '2019-03-20' AND DATE '2019-04-11' AND account_id IS NOT NULL GROUP BY account_id
"""

SCORED_VOLUMES = f"""
SELECT d.account_id, ds, count(DISTINCT write_seq) AS actual_rows
FROM (SELECT account_id, DATE '2019-04-12' + unnest(range(7))::INT AS ds FROM ({PAST_MEAN_VOLUMES})) d
LEFT JOIN daily_facts f ON f.account_id = d.account_id AND ts::DATE = ds GROUP BY ALL
"""
