"""DuckDB SQL implementations of the cluster reports."""

from runledger.plans.steps.sql import POLLS, SUBMISSIONS

JOBS = """
run_jobs AS (
    SELECT run_id, workflow_id, started_at, bucket, job_pos,
           job.local_file, job.job_key, job.args, job.action_on_failure,
           CASE WHEN job.job_key LIKE '/%' THEN job.job_key ELSE 'tasks/' || job.job_key END AS object_key,
           string_split(job.job_key, '/')[-1] AS base_name
    FROM (SELECT run_id, workflow_id, started_at, coalesce(cluster_spec.bucket, 'jobs-main') AS bucket,
                 unnest(jobs) AS job, (generate_subscripts(jobs, 1) - 1)::INT AS job_pos
          FROM workflow_runs)
)"""

_SUBNET_CHOICES = """
chosen AS (
    SELECT r.*, coalesce(spec.subnet_id, listed[CASE WHEN i >= 0 THEN i + 1 ELSE i END]) AS subnet_id
    FROM (SELECT run_id, started_at, cluster_spec AS spec, coalesce(cluster_spec.subnet_index, 0)::BIGINT AS i
          FROM workflow_runs WHERE cluster_spec IS NOT NULL) r
    LEFT JOIN (SELECT network, list(subnet_id ORDER BY list_pos, subnet_id) AS listed FROM subnets GROUP BY network) n
           ON n.network = spec.network
)"""

RUN_SUBNETS = f"WITH {_SUBNET_CHOICES} SELECT run_id, spec.network AS network, subnet_id FROM chosen"

CLUSTER_REQUESTS = f"""
WITH {_SUBNET_CHOICES}
SELECT run_id, 'cluster-' || replace(strftime(started_at, '%Y-%m-%d_%H:%M:%S.%f'), '.000000', '') AS cluster_name,
       's3://' || coalesce(spec.bucket, 'jobs-main') || '/logs/' || cluster_name AS log_uri,
       coalesce(spec.instance_count, 1) AS instance_count, coalesce(spec.master_type, 'm4.xlarge') AS master_type,
       coalesce(spec.worker_type, 'm4.xlarge') AS worker_type, subnet_id,
       CASE WHEN spec.subnet_id IS NOT NULL THEN 'given' WHEN subnet_id IS NOT NULL THEN 'found'
            ELSE 'unresolved' END AS subnet_source
FROM chosen
"""

BOOTSTRAP_SCRIPTS = """
WITH parts AS (
    SELECT run_id, coalesce(cluster_spec.bucket, 'jobs-main') AS bucket,
           CASE WHEN cluster_spec.bootstrap_script IS NULL THEN '#!/bin/bash\nset -e\nset -x\n'
                ELSE replace(replace(try(decode(content)), chr(13) || '\n', '\n'), chr(13), '\n') END AS opening,
           [item FOR item IN cluster_spec.yum IF item IS NOT NULL] AS yum,
           [concat(pin.name, '==', pin.version) FOR pin IN cluster_spec.pinned IF pin IS NOT NULL] AS pinned,
           ['\n' || item || ' \\' FOR item IN cluster_spec.unpinned IF item IS NOT NULL] AS unpinned
    FROM workflow_runs LEFT JOIN local_files ON path = cluster_spec.bootstrap_script WHERE cluster_spec IS NOT NULL
), scripts AS (
    SELECT run_id, bucket, opening || concat(
        CASE WHEN yum IS NOT NULL THEN concat('\nsudo yum -y install ', array_to_string(yum, ' '), '\n') END,
        '\nsudo pip-3.6 install -U \\\nawscli \\\nboto3 \\',
        CASE WHEN pinned IS NOT NULL THEN concat('\n', array_to_string(pinned, ' \\ \n'), ' \\') END,
        array_to_string(unpinned, '')) AS script
    FROM parts
)
SELECT run_id, bucket, 'bootstrap_scripts/' || sha1(script) || '.sh' AS object_key, script FROM scripts
"""

BOOTSTRAP_LINKS = f"""
WITH links AS (SELECT *, 's3://' || bucket || '/' || object_key AS script_uri FROM ({BOOTSTRAP_SCRIPTS})),
uploads AS (
    SELECT script_uri, min(ended_at) AS ended_at FROM links JOIN task_attempts USING (run_id)
    WHERE task_id = 'upload_bootstrap' AND state = 'success' GROUP BY script_uri
)
SELECT run_id, script_uri, CASE
    WHEN script IS NULL THEN 'no_script'
    WHEN u.ended_at IS NOT NULL AND NOT EXISTS (
        FROM task_attempts a WHERE a.run_id = links.run_id AND task_id = 'create_cluster' AND started_at < u.ended_at)
        THEN 'uploaded'
    WHEN content = encode(script) THEN 'stored' WHEN content IS NOT NULL THEN 'damaged' ELSE 'missing' END AS status
FROM links LEFT JOIN uploads u USING (script_uri) LEFT JOIN stored_objects USING (bucket, object_key)
"""

PACKAGE_PIN_CHANGES = """
WITH runs AS (
    SELECT run_id, workflow_id, cluster_spec.pinned AS pinned,
           lag(run_id) OVER (PARTITION BY workflow_id ORDER BY started_at, run_id) AS previous_run_id
    FROM workflow_runs WHERE cluster_spec IS NOT NULL
), pins AS (
    SELECT run_id, pin.name AS package, arg_max(pin.version, pos) AS version
    FROM (SELECT run_id, unnest(pinned) AS pin, generate_subscripts(pinned, 1) AS pos FROM runs)
    WHERE pin.name IS NOT NULL AND pin.version IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT r.run_id, package, workflow_id, previous_run_id,
           max(version) FILTER (p.run_id = previous_run_id) AS old_version,
           max(version) FILTER (p.run_id = r.run_id) AS new_version
    FROM (SELECT *, unnest([run_id, previous_run_id]) AS side FROM runs WHERE previous_run_id IS NOT NULL) r
    JOIN pins p ON p.run_id = r.side GROUP BY ALL
)
SELECT *, CASE WHEN old_version IS NULL THEN 'added' WHEN new_version IS NULL THEN 'removed'
               ELSE 'changed' END AS change
FROM compared WHERE old_version IS DISTINCT FROM new_version
"""

JOB_STEPS = f"""
WITH {JOBS}
SELECT run_id, job_pos, unnest([0, 1]) AS step_pos,
       unnest(['setup - copy files_' || local_file, 'Run_Spark_' || job_key]) AS step_name,
       unnest([['aws', 's3', 'cp', 's3://' || bucket || '/' || object_key, '/home/hadoop/'],
               list_concat(['spark-submit', '/home/hadoop/' || base_name], j.args)]) AS args,
       coalesce(action_on_failure, 'TERMINATE_CLUSTER') AS action_on_failure, sha1(content) AS script_sha1
FROM run_jobs j LEFT JOIN local_files ON path = local_file WHERE local_file IS NOT NULL AND job_key IS NOT NULL
"""

JOB_PATHS = f"""
WITH {JOBS}
SELECT run_id, job_pos, object_key, 's3://' || bucket || '/' || object_key AS object_uri, base_name
FROM run_jobs WHERE job_key IS NOT NULL
"""

JOB_LINES = f"""
WITH {JOBS}
SELECT run_id, job_pos, concat('run ', run_id, ', job ', job_pos, ': ',
       array_to_string(list_concat(['spark-submit', '/home/hadoop/' || base_name],
                                   [coalesce(arg, '') FOR arg IN args]), ' ')) AS line
FROM run_jobs WHERE job_key IS NOT NULL
"""

BASE_NAME_COLLISIONS = f"""
WITH {JOBS}
SELECT run_id, base_name, list(DISTINCT job_key ORDER BY job_key) AS job_keys, count(*)::INT AS job_count,
       arg_max(job_key, job_pos) AS last_key
FROM run_jobs WHERE job_key IS NOT NULL GROUP BY run_id, base_name HAVING count(DISTINCT job_key) > 1
"""

REQUEST_PROBLEMS = f"""
WITH {JOBS}, specs AS (SELECT run_id, cluster_spec.* FROM workflow_runs WHERE cluster_spec IS NOT NULL),
asked AS (SELECT * FROM run_jobs SEMI JOIN specs USING (run_id)), {_SUBNET_CHOICES}
SELECT run_id, job_pos, 'absent_file' AS problem, local_file AS subject
FROM asked ANTI JOIN local_files ON path = local_file
UNION ALL SELECT run_id, job_pos, 'unsafe_key', job_key FROM asked
WHERE job_key IS NULL OR list_has_any(string_split(bucket || '/' || object_key, '/'), ['', '.', '..'])
UNION ALL SELECT run_id, job_pos, 'unknown_failure_action', action_on_failure FROM asked
WHERE action_on_failure NOT IN ('TERMINATE_JOB_FLOW', 'TERMINATE_CLUSTER', 'CANCEL_AND_WAIT', 'CONTINUE')
UNION ALL SELECT run_id, NULL, 'no_machines', instance_count::VARCHAR FROM specs WHERE instance_count < 1
UNION ALL SELECT run_id, NULL, 'absent_file', bootstrap_script
FROM specs ANTI JOIN local_files ON path = bootstrap_script WHERE bootstrap_script IS NOT NULL
UNION ALL SELECT run_id, NULL, 'unreadable_file', path
FROM specs JOIN local_files ON path = bootstrap_script WHERE try(decode(content)) IS NULL
UNION ALL SELECT run_id, NULL, 'unresolved_subnet', spec.network FROM chosen WHERE subnet_id IS NULL
UNION ALL SELECT run_id, NULL, 'unknown_subnet', subnet_id
FROM specs ANTI JOIN subnets USING (subnet_id) WHERE subnet_id IS NOT NULL
UNION ALL SELECT run_id, NULL, 'conflicting_pins', pin.name FROM (SELECT run_id, unnest(pinned) AS pin FROM specs)
WHERE pin.name IS NOT NULL GROUP BY run_id, pin.name HAVING count(DISTINCT pin.version) > 1
"""

TASK_CHAINS = """
WITH tasks AS (
    SELECT run_id, workflow_id, n::INT AS pos,
           CASE WHEN n < 3 THEN ['upload_bootstrap', 'find_subnet', 'create_cluster'][n + 1]
                WHEN n = size - 1 THEN 'remove_cluster'
                ELSE ['upload_scripts_', 'add_steps_', 'watch_step_'][n % 3 + 1] || (n // 3 - 1) END AS task
    FROM (SELECT *, unnest(range(size)) AS n
          FROM (SELECT *, 3 * coalesce(len(jobs), 0) + 4 AS size FROM workflow_runs WHERE cluster_spec IS NOT NULL))
), implied AS (
    SELECT run_id, pos, workflow_id, task AS src_task, lead(task) OVER (PARTITION BY run_id ORDER BY pos) AS dst_task
    FROM tasks QUALIFY dst_task IS NOT NULL
)
SELECT *, (workflow_id, src_task, dst_task) IN (SELECT (workflow_id, src_task, dst_task) FROM task_edges) AS is_declared
FROM implied
"""

CLUSTER_INSTANCE_HOURS = """
WITH lives AS (
    SELECT run_id, min(started_at) FILTER (task_id = 'create_cluster' AND state = 'success') AS born,
           greatest(max(started_at), max(ended_at)) AS gone
    FROM task_attempts GROUP BY run_id
), days AS (
    SELECT run_id, day::DATE AS ds,
           epoch_us(least(gone, day + INTERVAL 1 DAY)) - epoch_us(greatest(born, day)) AS micros
    FROM (SELECT *, unnest(generate_series(born::DATE::TIMESTAMP, gone, INTERVAL 1 DAY)) AS day FROM lives)
), machines AS (
    SELECT run_id, workflow_id,
           unnest([coalesce(cluster_spec.master_type, 'm4.xlarge'), coalesce(cluster_spec.worker_type, 'm4.xlarge')])
               AS machine_type,
           unnest([1, coalesce(cluster_spec.instance_count, 1)::HUGEINT - 1]) AS n
    FROM workflow_runs WHERE cluster_spec IS NOT NULL
)
SELECT ds, owner, machine_type, sum(n * micros) / 3600e6 AS instance_hours, count(DISTINCT run_id) AS run_count
FROM machines JOIN days USING (run_id) LEFT JOIN workflows USING (workflow_id) WHERE n > 0 AND micros > 0 GROUP BY ALL
"""

UNREMOVED_CLUSTERS = """
WITH creations AS (
    SELECT run_id, result_id, written_at, result_values[1] AS cluster_id FROM task_results
    WHERE task_id = 'create_cluster' AND result_key = 'return_value' AND result_values[1] IS NOT NULL
), removed AS (
    SELECT run_id, cluster_id FROM task_attempts JOIN creations USING (run_id)
    WHERE task_id = 'remove_cluster' AND state = 'success' AND written_at <= started_at
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY written_at DESC, result_id DESC) = 1
), leaked AS (
    SELECT run_id, cluster_id, min(written_at) AS created_at
    FROM creations ANTI JOIN removed USING (run_id, cluster_id) GROUP BY ALL
), activity AS (SELECT run_id, greatest(max(started_at), max(ended_at)) AS seen FROM task_attempts GROUP BY run_id)
SELECT run_id, cluster_id, created_at, coalesce(cluster_spec.instance_count, 1) AS instance_count,
       greatest(created_at, seen) AS last_activity_at,
       greatest(epoch_us(TIMESTAMP '2019-04-19') - epoch_us(last_activity_at), 0) / 3600e6 AS idle_hours
FROM leaked LEFT JOIN workflow_runs USING (run_id) LEFT JOIN activity USING (run_id)
"""

EARLY_CLUSTER_REMOVALS = f"""
WITH {POLLS}, {SUBMISSIONS}, steps AS (
    SELECT DISTINCT run_id, step_id, removed_at
    FROM submissions JOIN (SELECT run_id, min(started_at) AS removed_at FROM task_attempts
                           WHERE task_id = 'remove_cluster' AND state = 'success' GROUP BY run_id) USING (run_id)
    WHERE step_id IS NOT NULL AND written_at <= removed_at
)
SELECT run_id, step_id, removed_at, count(*) FILTER (ts <= removed_at) > 0 AS was_polled,
       first(state ORDER BY ts, poll_id) FILTER (is_end) AS later_state
FROM steps LEFT JOIN polls USING (run_id, step_id)
GROUP BY run_id, step_id, removed_at HAVING count(*) FILTER (is_end AND ts <= removed_at) = 0
"""
