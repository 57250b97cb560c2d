"""DuckDB SQL equivalents of the poll reports."""


def _json_field(path: str, *json_types: str) -> str:
    quoted_types = ", ".join(f"'{json_type}'" for json_type in json_types)
    return f"CASE WHEN json_type(body, '$.{path}') IN ({quoted_types}) THEN json_extract_string(body, '$.{path}') END"


POLLS = f"""
polls AS (
    SELECT *, client_error IS NULL AND http_status IS NOT DISTINCT FROM 200 AS is_answered,
           coalesce(is_answered AND state IN ('COMPLETED', 'CANCELLED', 'FAILED', 'INTERRUPTED'), false) AS is_end,
           CASE WHEN client_error IS NOT NULL THEN 'done'
                WHEN NOT is_answered OR NOT has_state THEN 'waiting'
                WHEN state IN ('PENDING', 'RUNNING', 'CONTINUE', 'CANCEL_PENDING') THEN 'waiting'
                WHEN state IN ('CANCELLED', 'FAILED', 'INTERRUPTED') THEN 'failed'
                ELSE 'done' END AS verdict
    FROM (SELECT *, try_cast({_json_field("ResponseMetadata.HTTPStatusCode", "BIGINT", "UBIGINT")} AS INT) AS http_status,
                 {_json_field("ResponseMetadata.RequestId", "VARCHAR")} AS request_id,
                 {_json_field("Step.Status.State", "VARCHAR")} AS state,
                 {_json_field("Step.Status.FailureDetails.Reason", "VARCHAR")} AS failure_reason,
                 json_type(body, '$.Step.Status.State') IS NOT NULL AS has_state
          FROM (SELECT DISTINCT *, CASE WHEN json_valid(response) THEN response END AS body FROM step_polls))
)"""

SUBMISSIONS = """
submissions AS (
    SELECT run_id, task_id, written_at, result_id, result_values[-1] AS step_id,
           row_number() OVER (PARTITION BY run_id, task_id ORDER BY written_at DESC, result_id DESC) = 1 AS is_latest
    FROM task_results WHERE starts_with(task_id, 'add_steps') AND result_key = 'return_value'
)"""

_DECISIONS = """
decisions AS (
    SELECT * FROM polls WHERE verdict <> 'waiting'
    QUALIFY row_number() OVER (PARTITION BY run_id, step_id ORDER BY ts, poll_id) = 1
)"""

FLAT_RESPONSES = f"""
WITH {POLLS}
SELECT poll_id, http_status, request_id, state, failure_reason, http_status IS NULL OR state IS NULL AS malformed
FROM polls
"""

POLL_VERDICTS = f"""
WITH {POLLS}
SELECT poll_id, run_id, step_id, verdict,
       CASE WHEN verdict = 'done' AND NOT is_end THEN 'unknown' ELSE verdict END AS strict_verdict
FROM polls
"""

FIRST_TERMINAL_POLLS = f"""
WITH {POLLS}, {_DECISIONS}
SELECT run_id, step_id, coalesce(verdict, 'waiting') AS verdict, poll_id, ts AS decided_at, first_polled_at
FROM (SELECT run_id, step_id, min(ts) AS first_polled_at FROM polls GROUP BY ALL)
LEFT JOIN decisions USING (run_id, step_id)
"""

STEP_OUTCOMES = f"""
WITH {POLLS}, {_DECISIONS}, steps AS (
    SELECT run_id, step_id, opening, coalesce(verdict, 'waiting') AS verdict
    FROM (SELECT run_id, step_id, min((ts, poll_id)) AS opening FROM polls GROUP BY ALL)
    LEFT JOIN decisions USING (run_id, step_id)
)
SELECT run_id, step_id, (count(*) OVER earlier)::INT AS step_seq, verdict,
       CASE WHEN bool_or(verdict <> 'done') OVER earlier THEN 'blocked' ELSE verdict END AS outcome
FROM steps WINDOW earlier AS (PARTITION BY run_id ORDER BY opening ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

FALSE_SUCCESSES = f"""
WITH {POLLS}, {_DECISIONS}
SELECT run_id, step_id, CASE WHEN client_error IS NOT NULL THEN 'client_error' ELSE 'unknown_state' END AS reason,
       ts AS decided_at, real_state, real_state_at
FROM decisions
LEFT JOIN (SELECT run_id, step_id, first(state ORDER BY ts, poll_id) AS real_state, min(ts) AS real_state_at
           FROM polls WHERE is_end GROUP BY ALL) USING (run_id, step_id)
WHERE verdict = 'done' AND NOT is_end
"""

SUBMISSION_VERDICTS = f"""
WITH {POLLS}, {_DECISIONS}, {SUBMISSIONS}
SELECT s.run_id, task_id, s.step_id, coalesce(d.verdict, 'waiting') AS verdict, d.ts AS decided_at,
       count(p.poll_id) FILTER (d.ts IS NULL OR (p.ts, p.poll_id) <= (d.ts, d.poll_id)) AS poll_count
FROM submissions s LEFT JOIN decisions d USING (run_id, step_id) LEFT JOIN polls p USING (run_id, step_id)
WHERE is_latest GROUP BY ALL
"""

RUN_OUTCOMES = f"""
WITH {POLLS}, {_DECISIONS}, {SUBMISSIONS}, judged AS (
    SELECT run_id, task_id, coalesce(verdict, 'waiting') AS verdict,
           row_number() OVER (PARTITION BY run_id ORDER BY written_at DESC, result_id DESC) - 1 AS later
    FROM submissions LEFT JOIN decisions USING (run_id, step_id) WHERE is_latest
)
SELECT run_id, workflow_id, logical_ts::DATE AS ds, count(*) AS submission_count,
       coalesce(arg_max(verdict, later) FILTER (verdict <> 'done'), 'done') AS outcome,
       arg_max(task_id, later) FILTER (verdict <> 'done') AS cause_task,
       coalesce(max(later) FILTER (verdict <> 'done'), 0) AS blocked_count
FROM workflow_runs JOIN judged USING (run_id) GROUP BY ALL
"""

STEP_STATE_SPANS = f"""
WITH {POLLS}, changes AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY run_id, step_id ORDER BY ts, poll_id) AS is_change
    FROM polls WHERE is_answered AND state IS NOT NULL
), spans AS (
    SELECT run_id, step_id, span_no, state, min(ts) AS started_at, count(*) AS poll_count
    FROM (SELECT *, (sum(is_change::INT) OVER (PARTITION BY run_id, step_id ORDER BY ts, poll_id))::INT AS span_no
          FROM changes)
    GROUP BY ALL
)
SELECT *, lead(state) OVER step AS next_state,
       (epoch_us(lead(started_at) OVER step) - epoch_us(started_at)) / 1e6 AS seconds_in_state
FROM spans WINDOW step AS (PARTITION BY run_id, step_id ORDER BY span_no)
"""

POLL_GAPS = f"""
WITH {POLLS}, gaps AS (
    SELECT workflow_id, run_id, step_id, epoch_us(ts) - epoch_us(max(ts) OVER earlier) AS gap
    FROM polls
    WINDOW earlier AS (
        PARTITION BY workflow_id, run_id, step_id ORDER BY ts, poll_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY bool_or(is_end) OVER earlier IS NOT TRUE
)
SELECT workflow_id, count(DISTINCT (run_id, step_id)) AS step_count, count(*) AS poll_count,
       count(*) FILTER (gap > 180000000) AS long_gaps,
       coalesce(sum(gap // 90000000 - 1) FILTER (gap > 180000000), 0)::BIGINT AS missed_polls,
       max(gap) / 1e6 AS max_gap_seconds
FROM gaps GROUP BY workflow_id
"""

OUTAGE_WINDOWS = f"""
WITH {POLLS}, slotted AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS slot FROM polls), down AS (
    SELECT slot, slot - INTERVAL 5 MINUTE IS DISTINCT FROM lag(slot) OVER (ORDER BY slot) AS is_first
    FROM slotted GROUP BY slot HAVING 5 * count(*) FILTER (NOT is_answered) >= count(*)
)
SELECT window_start, max(slot) + INTERVAL 5 MINUTE AS window_end, count(*) AS poll_count,
       count(*) FILTER (NOT is_answered) AS bad_count, count(DISTINCT run_id) FILTER (NOT is_answered) AS run_count
FROM slotted JOIN (SELECT slot, max(slot) FILTER (is_first) OVER (ORDER BY slot) AS window_start FROM down) USING (slot)
GROUP BY window_start
"""

WATCHER_AGREEMENT = f"""
WITH {POLLS}, watchers AS (
    SELECT a.*, result_values[CASE WHEN a.task_id = 'watch_step' THEN 1 ELSE -1 END] AS step_id
    FROM task_attempts a LEFT JOIN task_results r
      ON r.run_id = a.run_id AND r.task_id = 'add_steps' || a.task_id[11:] AND result_key = 'return_value'
     AND written_at <= started_at
    WHERE starts_with(a.task_id, 'watch_step')
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY written_at DESC, result_id DESC) = 1
)
SELECT attempt_id, w.run_id, task_id, w.state, w.step_id, coalesce(p.verdict, 'waiting') AS verdict, ts AS decided_at,
       w.state IS NOT DISTINCT FROM
           CASE p.verdict WHEN 'done' THEN 'success' WHEN 'failed' THEN 'failed' ELSE 'running' END AS agrees
FROM watchers w LEFT JOIN polls p
  ON p.run_id = w.run_id AND p.step_id = w.step_id AND p.verdict <> 'waiting'
 AND ts BETWEEN started_at AND coalesce(ended_at, 'infinity')
QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY ts, poll_id) = 1
"""

FAILURE_ACTION_BREACHES = f"""
WITH {POLLS}, {SUBMISSIONS}, jobs AS (
    SELECT run_id, unnest(jobs) AS job, (generate_subscripts(jobs, 1) - 1)::INT AS job_pos FROM workflow_runs
), submitted AS (
    SELECT s.*, job_pos, coalesce(job.action_on_failure, 'TERMINATE_CLUSTER') AS action
    FROM submissions s JOIN jobs USING (run_id)
    WHERE task_id = 'add_steps_' || job_pos OR (task_id = 'add_steps' AND job_pos = 0)
    QUALIFY row_number() OVER (PARTITION BY run_id, step_id ORDER BY written_at, result_id) = 1
), ended AS (
    SELECT s.*, ts, state, cluster_id FROM submitted s JOIN polls USING (run_id, step_id) WHERE is_end
    QUALIFY row_number() OVER (PARTITION BY run_id, step_id ORDER BY ts, poll_id) = 1
)
SELECT f.run_id, f.step_id, f.job_pos, f.ts AS failed_at, f.action, count(later.step_id) AS ran_after,
       CASE WHEN f.action IN ('TERMINATE_JOB_FLOW', 'TERMINATE_CLUSTER', 'CANCEL_AND_WAIT', 'CONTINUE') THEN coalesce(
           list(later.step_id ORDER BY later.written_at, later.result_id) FILTER (
               later.step_id IS NOT NULL AND f.action <> 'CONTINUE'
               AND (f.action <> 'CANCEL_AND_WAIT' OR later.written_at <= f.ts)), []) END AS forbidden_steps
FROM ended f LEFT JOIN ended later
  ON later.run_id = f.run_id AND later.cluster_id = f.cluster_id AND later.state IN ('COMPLETED', 'FAILED')
 AND (later.written_at, later.result_id) > (f.written_at, f.result_id)
WHERE f.state <> 'COMPLETED' GROUP BY f.run_id, f.step_id, f.job_pos, f.ts, f.action
"""
