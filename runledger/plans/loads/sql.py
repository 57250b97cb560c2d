"""DuckDB SQL versions of the load reports."""

DAY_SUMMARY = """
SELECT event_type, count(*) AS event_count,
       sum(CASE WHEN abs(value) < 1e16 THEN round(value::VARCHAR::DECIMAL(38,20), 2) END)::DOUBLE AS total_value
FROM events WHERE ts::DATE = DATE '2024-01-08' GROUP BY event_type
"""

DAY_SLICE = "SELECT * FROM daily_facts WHERE ts::DATE = DATE '2019-04-08'"

DAILY_ROLLUP = """
SELECT ts::DATE AS ds, fact_type, count(*) AS row_count, count(DISTINCT account_id) AS account_count,
       coalesce(sum(amount), 0)::DECIMAL(38,2) AS total_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM (SELECT DISTINCT * FROM daily_facts) WHERE ts IS NOT NULL GROUP BY ALL
"""

MISSING_DAYS = """
SELECT account_id, unnest(generate_series(DATE '2019-03-20', DATE '2019-04-18', INTERVAL 1 DAY))::DATE AS ds
FROM (SELECT DISTINCT account_id FROM daily_facts WHERE account_id IS NOT NULL)
EXCEPT SELECT account_id, ts::DATE FROM daily_facts
"""

EXACT_ACTIVE_ACCOUNTS = """
WITH active AS (SELECT DISTINCT ts::DATE AS ds, account_id FROM daily_facts
                WHERE ts IS NOT NULL AND account_id IS NOT NULL)
SELECT d.ds, count(*) FILTER (a.ds = d.ds) AS accounts_1d, count(DISTINCT account_id) AS accounts_7d
FROM (SELECT DISTINCT ds FROM active) d JOIN active a ON a.ds BETWEEN d.ds - 6 AND d.ds GROUP BY d.ds
"""

BOUNDED_BALANCES = """
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT ts::DATE AS ds, account_id, coalesce(amount, 0)::DECIMAL(38,2) AS amount,
           row_number() OVER (PARTITION BY ts::DATE, account_id ORDER BY ts, write_seq) AS n
    FROM (SELECT DISTINCT * FROM daily_facts) WHERE ts IS NOT NULL
), walk AS (
    SELECT ds, account_id, 0::BIGINT AS n, 0::DECIMAL(38,2) AS balance, 0::BIGINT AS clamps FROM numbered WHERE n = 1
    UNION ALL
    SELECT r.ds, r.account_id, r.n, least(greatest(balance + amount, 0), 500),
           clamps + (balance + amount NOT BETWEEN 0 AND 500)::INT
    FROM walk w JOIN numbered r ON r.ds = w.ds AND r.account_id IS NOT DISTINCT FROM w.account_id AND r.n = w.n + 1
)
SELECT ds, account_id, max(n) AS row_count, arg_max(balance, n)::DECIMAL(18,2) AS closing_balance,
       max(clamps) AS clamp_count
FROM walk GROUP BY ALL
"""

DAILY_QUALITY_PROFILE = """
WITH flagged AS (
    SELECT ts, copies, account_id IS NULL AS no_account, coalesce(replace(fact_type, ' ', ''), '') = '' AS no_type,
           amount IS NULL AS no_amount, ts > updated_at AS is_future, updated_at > ts + INTERVAL 24 HOUR AS is_late
    FROM (SELECT *, count(*) AS copies FROM daily_facts GROUP BY ALL)
)
SELECT ts::DATE AS ds, sum(copies)::BIGINT AS raw_rows, (sum(copies) - count(*))::BIGINT AS repeated_rows,
       count(*) FILTER (f.no_account) AS no_account, count(*) FILTER (f.no_type) AS no_type,
       count(*) FILTER (f.no_amount) AS no_amount, count(*) FILTER (is_future) AS future_rows,
       count(*) FILTER (is_late) AS late_rows,
       count(*) FILTER (NOT (f.no_account OR f.no_type OR f.no_amount OR is_future)) AS clean_rows
FROM flagged f GROUP BY 1
"""

DAY_LOAD_DIFFERENCES = """
WITH days AS (SELECT DISTINCT fact_id, ts::DATE AS ds FROM daily_facts WHERE ts IS NOT NULL),
winners AS (
    SELECT ds, fact_id, max(write_seq) FILTER (updated_at < ds + INTERVAL 25 HOUR) AS seen, max(write_seq) AS newest
    FROM days JOIN daily_facts USING (fact_id) GROUP BY ALL
), compared AS (
    SELECT ds, fact_id, max(write_seq) FILTER (write_seq = seen) AS loaded_seq,
           max(write_seq) FILTER (write_seq = newest) AS current_seq
    FROM winners JOIN daily_facts USING (fact_id) WHERE ts::DATE = ds GROUP BY ALL
)
SELECT *, CASE WHEN loaded_seq IS NULL THEN 'missing' WHEN current_seq IS NULL THEN 'extra'
               ELSE 'stale' END AS difference
FROM compared WHERE loaded_seq IS DISTINCT FROM current_seq
"""
