-- For each hero, the three opponents it fares worst against.
WITH heroes_matchups_dim_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'heroes_matchups' AND (load_date IS NULL OR load_date >= TIMESTAMP '2026-07-03 00:00:00')
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), heroes_matchups_dim_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM heroes_matchups_dim_packages p, json_each(p.package) e
),
heroes_matchups_dim_ranked AS (
    SELECT lower(trim(job_uid)) AS job_key, table_name, url, parent_id, body,
           row_number() OVER (PARTITION BY lower(trim(job_uid)), table_name, url
                              ORDER BY end_time DESC, body DESC NULLS LAST) AS rk
    FROM api_responses WHERE ok AND table_name = 'heroes_matchups'
), heroes_matchups_dim_winners AS (
    SELECT job_key, url, parent_id, body, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS shape
    FROM heroes_matchups_dim_ranked WHERE rk = 1
), heroes_matchups_dim_batch_end AS (
    SELECT lower(trim(job_uid)) AS job_key, max(end_time) AS batch_end FROM api_responses
    WHERE table_name = 'heroes_matchups' GROUP BY 1
), heroes_matchups_dim_fetched AS (
    SELECT w.job_key, w.url, w.parent_id, CAST(e.key AS BIGINT) AS position, e.value AS rec
    FROM heroes_matchups_dim_winners w, json_each(w.body) e WHERE w.shape = 'ARRAY'
    UNION ALL
    SELECT job_key, url, parent_id, 0 AS position, CAST(body AS JSON) AS rec FROM heroes_matchups_dim_winners WHERE shape = 'OBJECT'
), heroes_matchups_dim_new_records AS (
    SELECT 1 AS added, CAST(NULL AS TIMESTAMP) AS load_date, CAST(NULL AS BIGINT) AS job_id,
           CAST(NULL AS BIGINT) AS package_number, CAST(NULL AS VARCHAR) AS uid, CAST(NULL AS BIGINT) AS position,
           b.batch_end, f.job_key,
           row_number() OVER (PARTITION BY f.job_key ORDER BY f.parent_id NULLS FIRST, f.url, f.position) AS ordinal,
           f.parent_id, f.rec
    FROM heroes_matchups_dim_fetched f JOIN heroes_matchups_dim_batch_end b ON b.job_key = f.job_key
),
heroes_matchups_dim_typed AS (
    SELECT
           CASE WHEN added = 1 THEN parent_id ELSE CASE WHEN json_type(rec, '$."<id>"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."<id>"') AS BIGINT) WHEN json_type(rec, '$."<id>"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."<id>"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."<id>"') AS BIGINT) END END AS parent_hero_id,
           CASE WHEN json_type(rec, '$."hero_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."hero_id"') AS BIGINT) WHEN json_type(rec, '$."hero_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."hero_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."hero_id"') AS BIGINT) END AS hero_id,
           CASE WHEN json_type(rec, '$."games_played"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."games_played"') AS BIGINT) WHEN json_type(rec, '$."games_played"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."games_played"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."games_played"') AS BIGINT) END AS games_played,
           CASE WHEN json_type(rec, '$."wins"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) WHEN json_type(rec, '$."wins"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."wins"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) END AS wins,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM heroes_matchups_dim_records UNION ALL SELECT * FROM heroes_matchups_dim_new_records) r
    WHERE json_type(rec) = 'OBJECT'
), heroes_matchups_dim AS (
    SELECT parent_hero_id, hero_id, games_played, wins FROM heroes_matchups_dim_typed
    WHERE parent_hero_id IS NOT NULL AND hero_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent_hero_id, hero_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
)
, rated AS (
    SELECT parent_hero_id, hero_id, games_played, wins, wins / games_played AS win_rate FROM heroes_matchups_dim
    WHERE parent_hero_id IS NOT NULL AND hero_id IS NOT NULL AND games_played >= 20 AND wins IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY parent_hero_id ORDER BY win_rate ASC, hero_id ASC) AS rank FROM rated
)
SELECT parent_hero_id, CAST(rank AS INTEGER) AS rank, hero_id, games_played, wins, win_rate FROM ranked WHERE rank <= 3
