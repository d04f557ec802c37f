-- heroes_matchups_dim from the stored heroes_matchups packages: converted fields, last record in load order per key.
WITH loaded_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'heroes_matchups'
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), loaded_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM loaded_packages p, json_each(p.package) e
),
loaded_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."<id>"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."<id>"') AS BIGINT) WHEN json_type(rec, '$."<id>"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."<id>"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."<id>"') AS BIGINT) END AS parent_hero_id,
           CASE WHEN json_type(rec, '$."hero_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."hero_id"') AS BIGINT) WHEN json_type(rec, '$."hero_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."hero_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."hero_id"') AS BIGINT) END AS hero_id,
           CASE WHEN json_type(rec, '$."games_played"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."games_played"') AS BIGINT) WHEN json_type(rec, '$."games_played"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."games_played"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."games_played"') AS BIGINT) END AS games_played,
           CASE WHEN json_type(rec, '$."wins"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) WHEN json_type(rec, '$."wins"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."wins"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) END AS wins,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM loaded_records) r
    WHERE json_type(rec) = 'OBJECT'
), loaded AS (
    SELECT parent_hero_id, hero_id, games_played, wins FROM loaded_typed
    WHERE parent_hero_id IS NOT NULL AND hero_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent_hero_id, hero_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
)
SELECT * FROM loaded
