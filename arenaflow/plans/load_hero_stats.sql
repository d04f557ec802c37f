-- heroes_dict from the stored hero_stats packages: converted fields, last record in load order per key.
WITH loaded_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'hero_stats'
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), loaded_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM loaded_packages p, json_each(p.package) e
),
loaded_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."id"') AS BIGINT) WHEN json_type(rec, '$."id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."id"') AS BIGINT) END AS hero_id,
           CASE WHEN json_type(rec, '$."pro_ban"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."pro_ban"') AS BIGINT) WHEN json_type(rec, '$."pro_ban"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."pro_ban"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."pro_ban"') AS BIGINT) END AS pro_ban,
           CASE WHEN json_type(rec, '$."pro_win"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."pro_win"') AS BIGINT) WHEN json_type(rec, '$."pro_win"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."pro_win"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."pro_win"') AS BIGINT) END AS pro_win,
           CASE WHEN json_type(rec, '$."pro_pick"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."pro_pick"') AS BIGINT) WHEN json_type(rec, '$."pro_pick"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."pro_pick"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."pro_pick"') AS BIGINT) END AS pro_pick,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM loaded_records) r
    WHERE json_type(rec) = 'OBJECT'
), loaded AS (
    SELECT hero_id, pro_ban, pro_win, pro_pick FROM loaded_typed
    WHERE hero_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hero_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
)
SELECT * FROM loaded
