-- One row per attempt of each distinct fetched response, with its 'Try: k' log entry.
WITH responses AS (
    SELECT DISTINCT job_uid, url, start_time, attempts FROM api_responses
), tries AS (
    SELECT job_uid, url, start_time, attempts, unnest(generate_series(1, len(attempts))) AS i FROM responses
)
SELECT job_uid, url, start_time,
       CAST(i - 1 AS INTEGER) AS attempt,
       attempts[i].status AS status,
       'Try: ' || CAST(i - 1 AS VARCHAR) AS log_key,
       CASE WHEN attempts[i].status = 200 THEN 'Data was extracted successfully'
            WHEN attempts[i].status IS NOT NULL THEN 'Status code of response is ' || CAST(attempts[i].status AS VARCHAR)
            ELSE attempts[i].error END AS message
FROM tries
