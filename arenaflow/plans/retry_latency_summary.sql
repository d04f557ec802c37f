-- Per source over distinct responses: retries, failures, fetch seconds and attempts.
WITH responses AS (
    SELECT DISTINCT job_uid, url, start_time, end_time, table_name, ok, attempts FROM api_responses
)
SELECT table_name,
       count(*) AS n_responses,
       count(*) FILTER (WHERE len(attempts) > 1) AS n_retried,
       count(*) FILTER (WHERE NOT ok) AS n_failed,
       avg(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS avg_seconds,
       max(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS max_seconds,
       avg(len(attempts)) AS avg_attempts
FROM responses
GROUP BY table_name
