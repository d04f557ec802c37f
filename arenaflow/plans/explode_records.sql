-- Records of every distinct successful response, in body order.
WITH responses AS (
    SELECT DISTINCT job_uid, url, start_time, end_time, table_name, parent_id, body FROM api_responses
    WHERE ok AND table_name IS NOT NULL
), shaped AS (
    SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS shape FROM responses
), records AS (
    SELECT r.job_uid, r.url, r.start_time, r.end_time, r.table_name, r.parent_id, CAST(e.key AS BIGINT) AS position,
           e.value AS rec
    FROM shaped r, json_each(r.body) e WHERE r.shape = 'ARRAY'
    UNION ALL
    SELECT job_uid, url, start_time, end_time, table_name, parent_id, 0, CAST(body AS JSON) FROM shaped WHERE shape = 'OBJECT'
)
SELECT job_uid, url, start_time, position, table_name, parent_id, CAST(rec AS VARCHAR) AS record FROM records
