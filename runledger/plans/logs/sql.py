"""DuckDB SQL versions of the log reports."""

LINES = r"""
raw_lines AS (
    SELECT path, unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS line_pos, len(parts) AS part_count
    FROM (SELECT path, regexp_split_to_array(content, '\r?\n') AS parts FROM task_logs)
), matched AS (
    SELECT path, line_pos, line,
           regexp_extract(line, '(?s)^\[(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3})\] '
                                || '(\{\{?)([^{}:]+):(\d{1,9})(\}\}?) ([A-Z]+) - (.*)$',
                          ['time', 'opening', 'file', 'lineno', 'closing', 'level', 'message']) AS found
    FROM raw_lines WHERE line_pos < part_count OR line <> ''
), headed AS (
    SELECT *, CASE WHEN found.level <> '' AND length(found.opening) = length(found.closing) THEN found END AS header
    FROM matched
), lines AS (
    SELECT path, line_pos, line,
           CASE WHEN header.time >= '0001' THEN try_strptime(header.time, '%Y-%m-%d %H:%M:%S,%g') END AS logged_at,
           header.file AS filename, header.lineno::INT AS lineno, header.level AS level,
           coalesce(header.message, line) AS message
    FROM headed
)"""

LOG_RECORDS = f"""
WITH {LINES}
SELECT path, min(line_pos) AS first_line, count(*)::INT AS line_count, min(logged_at) AS logged_at, min(level) AS level,
       string_agg(message, '\n' ORDER BY line_pos) AS body
FROM (SELECT *, count(level) OVER (PARTITION BY path ORDER BY line_pos) AS record FROM lines) GROUP BY path, record
"""

FAILURE_CAUSES = f"""
WITH {LINES}, errors AS (
    SELECT path, arg_max(line, line_pos) AS line FROM lines
    WHERE regexp_matches(line, '^[A-Za-z0-9._]*(Error|Exception): ') GROUP BY path
), failed AS (
    SELECT attempt_id, run_id, task_id,
           row_number() OVER (PARTITION BY run_id, task_id ORDER BY started_at, attempt_id) AS n
    FROM task_attempts QUALIFY state = 'failed'
)
SELECT attempt_id, run_id, task_id, l.path IS NOT NULL AS log_found, regexp_extract(line, '^[^:]*') AS error_type,
       regexp_replace(line, '^[^:]*: ', '') AS error_message
FROM failed LEFT JOIN workflow_runs USING (run_id) LEFT JOIN workflows USING (workflow_id)
LEFT JOIN task_logs l ON l.path = name || '/' || task_id || '/'
    || replace(strftime(logical_ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00/' || n || '.log'
LEFT JOIN errors e ON e.path = l.path
"""

FREQUENT_MESSAGES = f"""
WITH {LINES}
SELECT regexp_replace(message, '[0-9]+', '#', 'g') AS pattern, count(*) AS line_estimate
FROM lines WHERE level IS NOT NULL GROUP BY pattern QUALIFY 100 * count(*) >= sum(count(*)) OVER ()
"""
