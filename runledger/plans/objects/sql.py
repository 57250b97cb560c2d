"""DuckDB SQL equivalents of the object store reports."""

from runledger.plans.clusters.sql import JOBS

_POSITIONS = """
positions AS (
    SELECT *, object_keys[pos + 1] AS object_key, payloads[pos + 1] AS payload
    FROM (SELECT *, unnest(range(least(len(object_keys), len(payloads))))::INT AS pos
          FROM (SELECT DISTINCT * FROM upload_requests) WHERE object_keys IS NOT NULL AND payloads IS NOT NULL)
)"""

PAIRS = f"""
{_POSITIONS}, pairs AS (
    SELECT upload_id, ts, run_id, bucket, pos, object_key, payload, file_type IS NOT DISTINCT FROM 'str' AS is_inline,
           replace_existing IS NOT FALSE AS replaces
    FROM positions WHERE object_key IS NOT NULL AND payload IS NOT NULL
)"""

_WRITES = f"""
{PAIRS}, sent AS (
    SELECT p.*, CASE WHEN is_inline THEN encode(payload) ELSE f.content END AS content
    FROM pairs p LEFT JOIN local_files f ON f.path = payload WHERE is_inline OR f.path IS NOT NULL
), writes AS (
    SELECT *,
           row_number() OVER (PARTITION BY bucket, object_key ORDER BY upload_id IS NOT NULL, ts, upload_id, pos) AS n
    FROM (SELECT bucket, object_key, content, modified_at AS ts, true AS replaces FROM stored_objects
          UNION ALL BY NAME SELECT * FROM sent)
)"""

POSITIONAL_PAIRS = f"""
WITH {_POSITIONS}
SELECT upload_id, pos, object_key, payload, greatest(len(object_keys) - len(payloads), 0)::INT AS dropped_keys,
       greatest(len(payloads) - len(object_keys), 0)::INT AS dropped_payloads
FROM positions
"""

RUN_MANIFESTS = """
WITH requests AS (SELECT DISTINCT * FROM upload_requests WHERE run_id IS NOT NULL), items AS (
    SELECT run_id, ts, upload_id, generate_subscripts(object_keys, 1) AS pos,
           bucket || '/' || unnest(object_keys) AS item
    FROM requests
)
SELECT run_id, count(item) AS item_count,
       concat('# begin\n', string_agg(item, '\n' ORDER BY ts, upload_id, pos), '\n# end') AS manifest
FROM (SELECT DISTINCT run_id FROM requests) LEFT JOIN items USING (run_id) GROUP BY run_id
"""

OBJECTS_AFTER_UPLOADS = f"""
WITH {_WRITES}
SELECT bucket, object_key, sha1(last(content ORDER BY n) FILTER (is_applied)) AS content_sha1,
       octet_length(last(content ORDER BY n) FILTER (is_applied)) AS size_bytes,
       last(w.upload_id ORDER BY n) FILTER (is_applied) AS upload_id,
       count(w.upload_id) FILTER (is_applied) AS write_count, count(*) FILTER (NOT is_applied) AS refused_count
FROM (SELECT *, replaces OR n = 1 AS is_applied FROM writes) w GROUP BY bucket, object_key
"""

PUBLISHED_OBJECTS = """
WITH named AS (
    SELECT *, bucket || '/' || object_key AS destination,
           CASE WHEN list_has_any(string_split(destination, '/'), ['', '.', '..']) THEN 'unsafe'
                WHEN strlen(destination) > 4095 OR contains(destination, chr(0)) THEN 'failed'
                WHEN list_max([strlen(name) FOR name IN string_split(destination, '/')]) > 255 THEN 'failed'
           END AS problem
    FROM stored_objects
), judged AS (
    SELECT *, coalesce(problem, CASE WHEN EXISTS (
        SELECT 1 FROM named below
        WHERE below.problem IS NULL AND starts_with(below.destination, named.destination || '/'))
        THEN 'failed' ELSE 'published' END) AS status
    FROM named
)
SELECT bucket, object_key, status, CASE WHEN status = 'published' THEN octet_length(content) END AS size_bytes,
       CASE WHEN status = 'published' THEN sha1(content) END AS content_sha1
FROM judged
"""

OBJECT_VERSIONS = f"""
WITH {_WRITES}, versions AS (
    SELECT * FROM writes WHERE replaces OR n = 1
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY bucket, object_key ORDER BY n)
)
SELECT bucket, object_key, (row_number() OVER timeline)::INT AS version_no, sha1(content) AS content_sha1,
       ts AS valid_from, lead(ts) OVER timeline AS valid_to
FROM versions WINDOW timeline AS (PARTITION BY bucket, object_key ORDER BY n)
"""

REDUNDANT_UPLOADS = f"""
WITH {_WRITES}
SELECT bucket, ts::DATE AS ds, count(*) AS upload_count, sum(size)::BIGINT AS upload_bytes,
       count(*) FILTER (n > 1) AS redundant_count, coalesce(sum(size) FILTER (n > 1), 0)::BIGINT AS redundant_bytes
FROM (SELECT bucket, ts, octet_length(content) AS size,
             row_number() OVER (PARTITION BY bucket, content ORDER BY ts, upload_id, pos) AS n FROM sent)
GROUP BY ALL
"""

OVERWRITE_RACES = f"""
WITH {PAIRS}, scripts AS (SELECT * FROM pairs WHERE replaces AND starts_with(object_key, 'tasks/'))
SELECT a.upload_id, a.pos, a.run_id, bucket, object_key, count(*) AS rival_count,
       first(b.upload_id ORDER BY b.ts, b.upload_id) AS rival_upload_id, min(b.ts) AS rival_ts
FROM scripts a JOIN scripts b USING (bucket, object_key)
WHERE a.run_id IS NOT NULL AND b.run_id IS DISTINCT FROM a.run_id AND b.payload <> a.payload
  AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 15 MINUTE
GROUP BY ALL
"""

CONTENT_KEYS = (
    "SELECT path, 'by_content/' || sha1(content) AS content_key FROM local_files"
)

DISTINCT_CONTENTS = """
SELECT sha1(content) AS content_sha1, octet_length(content) AS size_bytes,
       count(*) OVER (PARTITION BY content) AS copy_count, bucket, object_key,
       size_bytes * (copy_count - 1) AS wasted_bytes
FROM stored_objects QUALIFY row_number() OVER (PARTITION BY content ORDER BY bucket, object_key) = 1
"""

CONTENT_ADDRESSES = """
SELECT bucket, object_key, 'bootstrap_scripts/' || sha1(content) || '.sh' AS expected_key,
       CASE WHEN object_key = expected_key THEN 'ok'
            WHEN regexp_full_match(object_key, 'bootstrap_scripts/[0-9a-f]{40}[.]sh') THEN 'damaged'
            ELSE 'misnamed' END AS status
FROM stored_objects WHERE starts_with(object_key, 'bootstrap_scripts/')
"""

PREFIX_USAGE = """
SELECT bucket, left(object_key, cut) AS prefix, (len(string_split(prefix, '/')) - 1)::INT AS depth,
       count(*) AS object_count, sum(size)::BIGINT AS total_bytes, max(modified_at) AS last_modified_at
FROM (SELECT bucket, object_key, modified_at, octet_length(content) AS size,
             unnest(range(length(object_key) + 1)) AS cut
      FROM stored_objects)
WHERE cut = 0 OR object_key[cut] = '/' GROUP BY ALL
"""

STORE_SYNC_PLAN = f"""
WITH {JOBS}, latest AS (
    SELECT run_id FROM workflow_runs
    QUALIFY row_number() OVER (PARTITION BY workflow_id ORDER BY started_at DESC, run_id DESC) = 1
), wanted AS (
    SELECT bucket, object_key, last(local_file ORDER BY started_at, run_id, job_pos) AS source_path
    FROM run_jobs JOIN latest USING (run_id) WHERE local_file IS NOT NULL AND job_key IS NOT NULL GROUP BY ALL
)
SELECT bucket, object_key, source_path,
       CASE WHEN source_path IS NULL THEN 'unused' WHEN f.path IS NULL THEN 'no_source'
            WHEN s.content IS NULL THEN 'create' WHEN s.content = f.content THEN 'keep' ELSE 'update' END AS action
FROM wanted FULL JOIN stored_objects s USING (bucket, object_key) LEFT JOIN local_files f ON f.path = source_path
WHERE source_path IS NOT NULL OR starts_with(object_key, 'tasks/')
"""

SHARED_OBJECT_GROUPS = f"""
WITH RECURSIVE {JOBS},
uses AS (SELECT DISTINCT workflow_id, bucket, object_key FROM run_jobs WHERE job_key IS NOT NULL),
links AS MATERIALIZED (
    SELECT DISTINCT a.workflow_id AS one, b.workflow_id AS other FROM uses a JOIN uses b USING (bucket, object_key)
), linked AS (
    SELECT * FROM links UNION SELECT linked.one, links.other FROM linked JOIN links ON links.one = linked.other
)
SELECT one AS workflow_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
       count(DISTINCT (bucket, object_key)) AS object_count
FROM linked JOIN uses ON uses.workflow_id = other GROUP BY one
"""
