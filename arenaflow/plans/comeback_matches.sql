-- Matches won by the side that trailed by at least 10,000 gold.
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
),
pro_matches_fact_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'pro_matches' AND (load_date IS NULL OR load_date >= TIMESTAMP '2026-07-03 00:00:00')
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), pro_matches_fact_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM pro_matches_fact_packages p, json_each(p.package) e
),
pro_matches_fact_ranked AS (
    SELECT lower(trim(job_uid)) AS job_key, table_name, url, parent_id, body,
           row_number() OVER (PARTITION BY lower(trim(job_uid)), table_name, url
                              ORDER BY end_time DESC, body DESC NULLS LAST) AS rk
    FROM api_responses WHERE ok AND table_name = 'pro_matches'
), pro_matches_fact_winners AS (
    SELECT job_key, url, parent_id, body, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS shape
    FROM pro_matches_fact_ranked WHERE rk = 1
), pro_matches_fact_batch_end AS (
    SELECT lower(trim(job_uid)) AS job_key, max(end_time) AS batch_end FROM api_responses
    WHERE table_name = 'pro_matches' GROUP BY 1
), pro_matches_fact_fetched AS (
    SELECT w.job_key, w.url, w.parent_id, CAST(e.key AS BIGINT) AS position, e.value AS rec
    FROM pro_matches_fact_winners w, json_each(w.body) e WHERE w.shape = 'ARRAY'
    UNION ALL
    SELECT job_key, url, parent_id, 0 AS position, CAST(body AS JSON) AS rec FROM pro_matches_fact_winners WHERE shape = 'OBJECT'
), pro_matches_fact_new_records AS (
    SELECT 1 AS added, CAST(NULL AS TIMESTAMP) AS load_date, CAST(NULL AS BIGINT) AS job_id,
           CAST(NULL AS BIGINT) AS package_number, CAST(NULL AS VARCHAR) AS uid, CAST(NULL AS BIGINT) AS position,
           b.batch_end, f.job_key,
           row_number() OVER (PARTITION BY f.job_key ORDER BY f.parent_id NULLS FIRST, f.url, f.position) AS ordinal,
           f.parent_id, f.rec
    FROM pro_matches_fact_fetched f JOIN pro_matches_fact_batch_end b ON b.job_key = f.job_key
),
pro_matches_fact_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."match_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."match_id"') AS BIGINT) WHEN json_type(rec, '$."match_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."match_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."match_id"') AS BIGINT) END AS match_id,
           CASE WHEN json_type(rec, '$."leagueid"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."leagueid"') AS BIGINT) WHEN json_type(rec, '$."leagueid"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."leagueid"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."leagueid"') AS BIGINT) END AS league_id,
           CASE WHEN abs(CASE WHEN json_type(rec, '$."start_time"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."start_time"') AS BIGINT) WHEN json_type(rec, '$."start_time"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."start_time"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."start_time"') AS BIGINT) END) <= 253402300799 THEN make_timestamp((CASE WHEN json_type(rec, '$."start_time"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."start_time"') AS BIGINT) WHEN json_type(rec, '$."start_time"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."start_time"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."start_time"') AS BIGINT) END) * 1000000) END AS start_time,
           CASE WHEN json_type(rec, '$."duration"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."duration"') AS BIGINT) WHEN json_type(rec, '$."duration"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."duration"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."duration"') AS BIGINT) END AS duration,
           CASE WHEN json_type(rec, '$."series_type"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."series_type"') AS BIGINT) WHEN json_type(rec, '$."series_type"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."series_type"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."series_type"') AS BIGINT) END AS series_type,
           CASE WHEN json_type(rec, '$."radiant_win"') = 'BOOLEAN' THEN json_extract_string(rec, '$."radiant_win"') = 'true' END AS radiant_win,
           CASE WHEN json_type(rec, '$."radiant_team_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."radiant_team_id"') AS BIGINT) WHEN json_type(rec, '$."radiant_team_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."radiant_team_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."radiant_team_id"') AS BIGINT) END AS radiant_team_id,
           CASE WHEN json_type(rec, '$."dire_team_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."dire_team_id"') AS BIGINT) WHEN json_type(rec, '$."dire_team_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."dire_team_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."dire_team_id"') AS BIGINT) END AS dire_team_id,
           CASE WHEN json_type(rec, '$."radiant_score"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."radiant_score"') AS BIGINT) WHEN json_type(rec, '$."radiant_score"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."radiant_score"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."radiant_score"') AS BIGINT) END AS radiant_score,
           CASE WHEN json_type(rec, '$."dire_score"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."dire_score"') AS BIGINT) WHEN json_type(rec, '$."dire_score"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."dire_score"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."dire_score"') AS BIGINT) END AS dire_score,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM pro_matches_fact_records UNION ALL SELECT * FROM pro_matches_fact_new_records) r
    WHERE json_type(rec) = 'OBJECT'
), pro_matches_fact AS (
    SELECT match_id, league_id, start_time, duration, series_type, radiant_win, radiant_team_id, dire_team_id, radiant_score, dire_score FROM pro_matches_fact_typed
    WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
)
, both_tables AS (
    SELECT m.match_id, m.radiant_gold_adv AS adv, f.radiant_win, f.league_id
    FROM matches_dim m JOIN pro_matches_fact f ON f.match_id = m.match_id
    WHERE f.radiant_win IS NOT NULL AND m.radiant_gold_adv IS NOT NULL
), minutes AS (
    SELECT match_id, radiant_win, league_id, unnest(generate_series(0, len(adv) - 1)) AS minute, adv FROM both_tables
), deficits AS (
    SELECT match_id, radiant_win, league_id, minute,
           CASE WHEN radiant_win THEN -adv[minute + 1] ELSE adv[minute + 1] END AS deficit
    FROM minutes WHERE adv[minute + 1] IS NOT NULL
), best AS (
    SELECT match_id, radiant_win, league_id, deficit AS max_deficit, minute FROM deficits
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY deficit DESC, minute ASC) = 1
)
SELECT match_id, CASE WHEN radiant_win THEN 'radiant' ELSE 'dire' END AS winner, max_deficit,
       CAST(minute AS INTEGER) AS minute, league_id
FROM best WHERE max_deficit >= 10000
