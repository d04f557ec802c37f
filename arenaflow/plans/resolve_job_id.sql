-- Registered job id of each (job_uid, table_name) pair of fetched responses; uids match ignoring case and blanks.
WITH pairs AS (
    SELECT DISTINCT job_uid, table_name FROM api_responses
), ids AS (
    SELECT lower(trim(uid)) AS job_key, min(id) AS job_id FROM etl_jobs GROUP BY 1
)
SELECT p.job_uid, p.table_name, i.job_id
FROM pairs p LEFT JOIN ids i ON lower(trim(p.job_uid)) = i.job_key
