-- One row per response record and mapping row of its source: target field and the value's JSON text.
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
, rules AS (
    SELECT DISTINCT table_name_source, source_field, target_field, table_name_dwh FROM field_mappings
)
SELECT r.job_uid, r.url, r.start_time, r.position, m.table_name_dwh, m.target_field,
       CASE WHEN m.source_field = '<id>' THEN CAST(r.parent_id AS VARCHAR)
            WHEN json_type(r.rec) = 'OBJECT' AND json_type(r.rec, '$."' || m.source_field || '"') <> 'NULL'
                THEN CAST(json_extract(r.rec, '$."' || m.source_field || '"') AS VARCHAR) END AS value
FROM records r JOIN rules m ON m.table_name_source = r.table_name
