-- The ten most picked heroes over all drafts (counts are exact), ties to the smaller hero id.
WITH matches_dim_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'matches' AND (load_date IS NULL OR load_date >= TIMESTAMP '2026-07-03 00:00:00')
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), matches_dim_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM matches_dim_packages p, json_each(p.package) e
),
matches_dim_ranked AS (
    SELECT lower(trim(job_uid)) AS job_key, table_name, url, parent_id, body,
           row_number() OVER (PARTITION BY lower(trim(job_uid)), table_name, url
                              ORDER BY end_time DESC, body DESC NULLS LAST) AS rk
    FROM api_responses WHERE ok AND table_name = 'matches'
), matches_dim_winners AS (
    SELECT job_key, url, parent_id, body, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS shape
    FROM matches_dim_ranked WHERE rk = 1
), matches_dim_batch_end AS (
    SELECT lower(trim(job_uid)) AS job_key, max(end_time) AS batch_end FROM api_responses
    WHERE table_name = 'matches' GROUP BY 1
), matches_dim_fetched AS (
    SELECT w.job_key, w.url, w.parent_id, CAST(e.key AS BIGINT) AS position, e.value AS rec
    FROM matches_dim_winners w, json_each(w.body) e WHERE w.shape = 'ARRAY'
    UNION ALL
    SELECT job_key, url, parent_id, 0 AS position, CAST(body AS JSON) AS rec FROM matches_dim_winners WHERE shape = 'OBJECT'
), matches_dim_new_records AS (
    SELECT 1 AS added, CAST(NULL AS TIMESTAMP) AS load_date, CAST(NULL AS BIGINT) AS job_id,
           CAST(NULL AS BIGINT) AS package_number, CAST(NULL AS VARCHAR) AS uid, CAST(NULL AS BIGINT) AS position,
           b.batch_end, f.job_key,
           row_number() OVER (PARTITION BY f.job_key ORDER BY f.parent_id NULLS FIRST, f.url, f.position) AS ordinal,
           f.parent_id, f.rec
    FROM matches_dim_fetched f JOIN matches_dim_batch_end b ON b.job_key = f.job_key
),
matches_dim_typed AS (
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
    FROM (SELECT * FROM matches_dim_records UNION ALL SELECT * FROM matches_dim_new_records) r
    WHERE json_type(rec) = 'OBJECT'
), matches_dim AS (
    SELECT match_id, league_id, patch, region, first_blood_time, picks_bans, radiant_xp_adv, radiant_gold_adv FROM matches_dim_typed
    WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
)
, drafts AS (
    SELECT m.match_id, CAST(m.picks_bans AS JSON) AS pb FROM matches_dim m
    WHERE m.picks_bans IS NOT NULL AND json_type(CAST(m.picks_bans AS JSON)) = 'ARRAY'
), entries AS (
    SELECT d.match_id, e.value AS entry FROM drafts d, json_each(d.pb) e WHERE json_type(e.value) = 'OBJECT'
), typed_entries AS (
    SELECT match_id,
           CASE WHEN json_type(entry, '$."hero_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(entry, '$."hero_id"') AS BIGINT) END AS hero_id,
           CASE WHEN json_type(entry, '$."is_pick"') = 'BOOLEAN' THEN json_extract_string(entry, '$."is_pick"') = 'true' END AS is_pick,
           CASE WHEN json_type(entry, '$."team"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(entry, '$."team"') AS BIGINT) END AS team
    FROM entries
)
, counts AS (
    SELECT hero_id, count(*) AS approx_picks FROM typed_entries WHERE is_pick AND hero_id IS NOT NULL GROUP BY hero_id
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY approx_picks DESC, hero_id ASC) AS INTEGER) AS rank, hero_id, approx_picks
    FROM counts
)
SELECT rank, hero_id, approx_picks FROM ranked WHERE rank <= 10
