-- Distinct responses that give no records: failed fetches, bodies that are not JSON, and JSON that is neither array nor object.
WITH responses AS (
    SELECT DISTINCT job_uid, url, start_time, table_name, ok, body, attempts FROM api_responses
), shaped AS (
    SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS shape FROM responses
)
SELECT job_uid, url, start_time, table_name,
       CASE WHEN NOT ok THEN 'fetch_failed' WHEN shape IS NULL THEN 'bad_json' ELSE 'bad_shape' END AS reason,
       CASE WHEN len(attempts) > 0 THEN attempts[len(attempts)].status END AS last_status
FROM shaped
WHERE NOT ok OR shape IS NULL OR shape NOT IN ('ARRAY', 'OBJECT')
