-- The last fetched pro_players record per account id.
WITH responses AS (
    SELECT DISTINCT job_uid, url, start_time, end_time, table_name, parent_id, body FROM api_responses
    WHERE ok AND table_name = 'pro_players'
), shaped AS (
    SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS shape FROM responses
), records AS (
    SELECT r.job_uid, r.url, r.start_time, r.end_time, r.table_name, r.parent_id, CAST(e.key AS BIGINT) AS position,
           e.value AS rec
    FROM shaped r, json_each(r.body) e WHERE r.shape = 'ARRAY'
    UNION ALL
    SELECT job_uid, url, start_time, end_time, table_name, parent_id, 0, CAST(body AS JSON) FROM shaped WHERE shape = 'OBJECT'
)
, keyed AS (
    SELECT *, CASE WHEN json_type(rec) = 'OBJECT' THEN CASE WHEN json_type(rec, '$."account_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."account_id"') AS BIGINT) WHEN json_type(rec, '$."account_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."account_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."account_id"') AS BIGINT) END END AS account_id FROM records
)
SELECT account_id, CAST(rec AS VARCHAR) AS record, end_time, position FROM keyed WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id
                           ORDER BY end_time DESC, start_time DESC, lower(job_uid) DESC, url DESC, position DESC) = 1
