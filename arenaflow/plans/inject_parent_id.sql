-- Records of fan-out sources with field "<id>" set to the id the request was made for.
WITH responses AS (
    SELECT DISTINCT job_uid, url, start_time, end_time, table_name, parent_id, body FROM api_responses
    WHERE ok AND table_name IN (SELECT table_name FROM api_sources WHERE contains(url, '<id>'))
), shaped AS (
    SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS shape FROM responses
), records AS (
    SELECT r.job_uid, r.url, r.start_time, r.end_time, r.table_name, r.parent_id, CAST(e.key AS BIGINT) AS position,
           e.value AS rec
    FROM shaped r, json_each(r.body) e WHERE r.shape = 'ARRAY'
    UNION ALL
    SELECT job_uid, url, start_time, end_time, table_name, parent_id, 0, CAST(body AS JSON) FROM shaped WHERE shape = 'OBJECT'
)
SELECT job_uid, url, start_time, position, CAST(CASE WHEN json_type(rec) = 'OBJECT' THEN CAST(map_from_entries(list_append(list_filter(map_entries(CAST(rec AS MAP(VARCHAR, JSON))), lambda e: e.key <> '<id>'), {'key': '<id>', 'value': CAST(coalesce(CAST(parent_id AS VARCHAR), 'null') AS JSON)})) AS JSON) ELSE rec END AS VARCHAR) AS record
FROM records
