-- Per job (uid lower-cased) once all responses streamed in: requests, successes, failures, time range.
WITH responses AS (SELECT DISTINCT * FROM api_responses)
SELECT lower(trim(job_uid)) AS job_uid, count(*) AS n_requests, count(*) FILTER (WHERE ok) AS n_ok,
       count(*) FILTER (WHERE NOT ok) AS n_failed, min(start_time) AS first_start, max(end_time) AS last_end
FROM responses GROUP BY 1
