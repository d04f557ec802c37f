-- Match start epochs of pro_matches records as UTC and Europe/Berlin wall-clock text.
WITH responses AS (
    SELECT DISTINCT job_uid, url, start_time, end_time, table_name, parent_id, body FROM api_responses
    WHERE ok AND table_name = 'pro_matches'
), shaped AS (
    SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS shape FROM responses
), records AS (
    SELECT r.job_uid, r.url, r.start_time, r.end_time, r.table_name, r.parent_id, CAST(e.key AS BIGINT) AS position,
           e.value AS rec
    FROM shaped r, json_each(r.body) e WHERE r.shape = 'ARRAY'
    UNION ALL
    SELECT job_uid, url, start_time, end_time, table_name, parent_id, 0, CAST(body AS JSON) FROM shaped WHERE shape = 'OBJECT'
)
, epochs AS (
    SELECT job_uid, url, start_time, position,
           CASE WHEN json_type(rec) = 'OBJECT' THEN CASE WHEN json_type(rec, '$."start_time"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."start_time"') AS BIGINT) WHEN json_type(rec, '$."start_time"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."start_time"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."start_time"') AS BIGINT) END END AS epoch
    FROM records
)
SELECT job_uid, url, start_time, position, epoch,
       strftime(make_timestamp(epoch * 1000000), '%Y-%m-%d %H:%M:%S') AS utc_text,
       strftime(timezone('Europe/Berlin', CAST(make_timestamp(epoch * 1000000) AS TIMESTAMPTZ)), '%Y-%m-%d %H:%M:%S') AS berlin_text
FROM epochs
