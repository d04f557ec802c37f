-- Per source and field: records sending it, as null, and whether the mapping lists it.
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
, objects AS (SELECT table_name, rec FROM records WHERE json_type(rec) = 'OBJECT'),
n AS (SELECT table_name, count(*) AS n_records FROM objects GROUP BY table_name),
sent AS (
    SELECT table_name, field, count(*) AS n_present,
           count(*) FILTER (WHERE json_type(rec, '$."' || field || '"') = 'NULL') AS n_null
    FROM (SELECT table_name, rec, unnest(json_keys(rec)) AS field FROM objects) GROUP BY table_name, field
), mapped AS (
    SELECT DISTINCT table_name_source AS table_name, source_field AS field FROM field_mappings WHERE source_field <> '<id>'
), fields AS (SELECT table_name, field FROM sent UNION SELECT table_name, field FROM mapped)
SELECT f.table_name, f.field, coalesce(n.n_records, 0) AS n_records, coalesce(s.n_present, 0) AS n_present,
       coalesce(s.n_null, 0) AS n_null,
       EXISTS (SELECT 1 FROM mapped m WHERE m.table_name = f.table_name AND m.field = f.field) AS mapped
FROM fields f LEFT JOIN sent s ON s.table_name = f.table_name AND s.field = f.field
LEFT JOIN n ON n.table_name = f.table_name
