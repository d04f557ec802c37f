-- Fetch health per source and ten-minute window of end time, late rows included.
WITH responses AS (SELECT DISTINCT * FROM api_responses)
SELECT table_name, time_bucket(INTERVAL 10 MINUTE, end_time) AS window_start, count(*) AS n_responses,
       count(*) FILTER (WHERE NOT ok) AS n_failed, count(*) FILTER (WHERE len(attempts) > 1) AS n_retried,
       sum(len(attempts)) AS n_attempts
FROM responses GROUP BY 1, 2
