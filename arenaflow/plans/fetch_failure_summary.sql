-- Attempts per source and outcome (status text, or the error text up to its first ':').
WITH responses AS (
    SELECT DISTINCT job_uid, url, start_time, table_name, attempts FROM api_responses
), tries AS (
    SELECT job_uid, url, start_time, table_name, unnest(attempts) AS a FROM responses
), outcomes AS (
    SELECT job_uid, url, start_time, table_name,
           CASE WHEN a.status IS NOT NULL THEN CAST(a.status AS VARCHAR)
                WHEN a.error IS NOT NULL THEN split_part(a.error, ':', 1)
                ELSE 'unknown' END AS outcome
    FROM tries
), per AS (
    SELECT table_name, outcome, count(*) AS n_attempts,
           count(DISTINCT (job_uid, url, start_time)) AS n_responses
    FROM outcomes GROUP BY table_name, outcome
)
SELECT table_name, outcome, n_attempts, n_responses,
       n_attempts / sum(n_attempts) OVER (PARTITION BY table_name) AS share
FROM per
