-- matches_dim from the stored matches packages: converted fields, last record in load order per key.
WITH loaded_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'matches'
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), loaded_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM loaded_packages p, json_each(p.package) e
),
loaded_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."match_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."match_id"') AS BIGINT) WHEN json_type(rec, '$."match_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."match_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."match_id"') AS BIGINT) END AS match_id,
           CASE WHEN json_type(rec, '$."leagueid"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."leagueid"') AS BIGINT) WHEN json_type(rec, '$."leagueid"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."leagueid"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."leagueid"') AS BIGINT) END AS league_id,
           CASE WHEN json_type(rec, '$."patch"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."patch"') AS BIGINT) WHEN json_type(rec, '$."patch"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."patch"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."patch"') AS BIGINT) END AS patch,
           CASE WHEN json_type(rec, '$."region"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."region"') AS BIGINT) WHEN json_type(rec, '$."region"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."region"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."region"') AS BIGINT) END AS region,
           CASE WHEN json_type(rec, '$."first_blood_time"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."first_blood_time"') AS BIGINT) WHEN json_type(rec, '$."first_blood_time"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."first_blood_time"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."first_blood_time"') AS BIGINT) END AS first_blood_time,
           CASE WHEN json_type(rec, '$."picks_bans"') <> 'NULL' THEN CAST(json_extract(rec, '$."picks_bans"') AS VARCHAR) END AS picks_bans,
           CASE WHEN json_type(rec, '$."radiant_xp_adv"') = 'ARRAY' THEN list_transform(CAST(json_extract(rec, '$."radiant_xp_adv"') AS JSON[]), lambda e: CASE WHEN json_type(e) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$') AS BIGINT) WHEN json_type(e) = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(e, '$') AS BIGINT) END) END AS radiant_xp_adv,
           CASE WHEN json_type(rec, '$."radiant_gold_adv"') = 'ARRAY' THEN list_transform(CAST(json_extract(rec, '$."radiant_gold_adv"') AS JSON[]), lambda e: CASE WHEN json_type(e) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$') AS BIGINT) WHEN json_type(e) = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(e, '$') AS BIGINT) END) END AS radiant_gold_adv,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM loaded_records) r
    WHERE json_type(rec) = 'OBJECT'
), loaded AS (
    SELECT match_id, league_id, patch, region, first_blood_time, picks_bans, radiant_xp_adv, radiant_gold_adv FROM loaded_typed
    WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
)
SELECT * FROM loaded
