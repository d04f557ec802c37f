-- Win-loss record of every team per league tier (NULL tier for unknown leagues).
WITH pro_matches_fact_packages AS (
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
),
leagues_dict_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'leagues' AND (load_date IS NULL OR load_date >= TIMESTAMP '2026-07-03 00:00:00')
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), leagues_dict_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM leagues_dict_packages p, json_each(p.package) e
),
leagues_dict_ranked AS (
    SELECT lower(trim(job_uid)) AS job_key, table_name, url, parent_id, body,
           row_number() OVER (PARTITION BY lower(trim(job_uid)), table_name, url
                              ORDER BY end_time DESC, body DESC NULLS LAST) AS rk
    FROM api_responses WHERE ok AND table_name = 'leagues'
), leagues_dict_winners AS (
    SELECT job_key, url, parent_id, body, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS shape
    FROM leagues_dict_ranked WHERE rk = 1
), leagues_dict_batch_end AS (
    SELECT lower(trim(job_uid)) AS job_key, max(end_time) AS batch_end FROM api_responses
    WHERE table_name = 'leagues' GROUP BY 1
), leagues_dict_fetched AS (
    SELECT w.job_key, w.url, w.parent_id, CAST(e.key AS BIGINT) AS position, e.value AS rec
    FROM leagues_dict_winners w, json_each(w.body) e WHERE w.shape = 'ARRAY'
    UNION ALL
    SELECT job_key, url, parent_id, 0 AS position, CAST(body AS JSON) AS rec FROM leagues_dict_winners WHERE shape = 'OBJECT'
), leagues_dict_new_records AS (
    SELECT 1 AS added, CAST(NULL AS TIMESTAMP) AS load_date, CAST(NULL AS BIGINT) AS job_id,
           CAST(NULL AS BIGINT) AS package_number, CAST(NULL AS VARCHAR) AS uid, CAST(NULL AS BIGINT) AS position,
           b.batch_end, f.job_key,
           row_number() OVER (PARTITION BY f.job_key ORDER BY f.parent_id NULLS FIRST, f.url, f.position) AS ordinal,
           f.parent_id, f.rec
    FROM leagues_dict_fetched f JOIN leagues_dict_batch_end b ON b.job_key = f.job_key
),
leagues_dict_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."leagueid"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."leagueid"') AS BIGINT) WHEN json_type(rec, '$."leagueid"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."leagueid"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."leagueid"') AS BIGINT) END AS league_id,
           CASE WHEN json_type(rec, '$."name"') = 'VARCHAR' THEN json_extract_string(rec, '$."name"') END AS name,
           CASE WHEN json_type(rec, '$."tier"') = 'VARCHAR' THEN json_extract_string(rec, '$."tier"') END AS tier,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM leagues_dict_records UNION ALL SELECT * FROM leagues_dict_new_records) r
    WHERE json_type(rec) = 'OBJECT'
), leagues_dict AS (
    SELECT league_id, name, tier FROM leagues_dict_typed
    WHERE league_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
),
teams_dict_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'teams' AND (load_date IS NULL OR load_date >= TIMESTAMP '2026-07-03 00:00:00')
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), teams_dict_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM teams_dict_packages p, json_each(p.package) e
),
teams_dict_ranked AS (
    SELECT lower(trim(job_uid)) AS job_key, table_name, url, parent_id, body,
           row_number() OVER (PARTITION BY lower(trim(job_uid)), table_name, url
                              ORDER BY end_time DESC, body DESC NULLS LAST) AS rk
    FROM api_responses WHERE ok AND table_name = 'teams'
), teams_dict_winners AS (
    SELECT job_key, url, parent_id, body, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS shape
    FROM teams_dict_ranked WHERE rk = 1
), teams_dict_batch_end AS (
    SELECT lower(trim(job_uid)) AS job_key, max(end_time) AS batch_end FROM api_responses
    WHERE table_name = 'teams' GROUP BY 1
), teams_dict_fetched AS (
    SELECT w.job_key, w.url, w.parent_id, CAST(e.key AS BIGINT) AS position, e.value AS rec
    FROM teams_dict_winners w, json_each(w.body) e WHERE w.shape = 'ARRAY'
    UNION ALL
    SELECT job_key, url, parent_id, 0 AS position, CAST(body AS JSON) AS rec FROM teams_dict_winners WHERE shape = 'OBJECT'
), teams_dict_new_records AS (
    SELECT 1 AS added, CAST(NULL AS TIMESTAMP) AS load_date, CAST(NULL AS BIGINT) AS job_id,
           CAST(NULL AS BIGINT) AS package_number, CAST(NULL AS VARCHAR) AS uid, CAST(NULL AS BIGINT) AS position,
           b.batch_end, f.job_key,
           row_number() OVER (PARTITION BY f.job_key ORDER BY f.parent_id NULLS FIRST, f.url, f.position) AS ordinal,
           f.parent_id, f.rec
    FROM teams_dict_fetched f JOIN teams_dict_batch_end b ON b.job_key = f.job_key
),
teams_dict_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."team_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."team_id"') AS BIGINT) WHEN json_type(rec, '$."team_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."team_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."team_id"') AS BIGINT) END AS team_id,
           CASE WHEN json_type(rec, '$."name"') = 'VARCHAR' THEN json_extract_string(rec, '$."name"') END AS name,
           CASE WHEN json_type(rec, '$."wins"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) WHEN json_type(rec, '$."wins"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."wins"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) END AS wins,
           CASE WHEN json_type(rec, '$."losses"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."losses"') AS BIGINT) WHEN json_type(rec, '$."losses"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."losses"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."losses"') AS BIGINT) END AS losses,
           CASE WHEN json_type(rec, '$."rating"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(rec, '$."rating"') AS DOUBLE) WHEN json_type(rec, '$."rating"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."rating"'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(rec, '$."rating"') AS DOUBLE) END AS rating,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM teams_dict_records UNION ALL SELECT * FROM teams_dict_new_records) r
    WHERE json_type(rec) = 'OBJECT'
), teams_dict AS (
    SELECT team_id, name, wins, losses, rating FROM teams_dict_typed
    WHERE team_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
)
, sides AS (
    SELECT league_id, radiant_team_id AS team_id, CASE WHEN radiant_win THEN 'won' WHEN NOT radiant_win THEN 'lost' END AS result
    FROM pro_matches_fact WHERE radiant_team_id IS NOT NULL
    UNION ALL
    SELECT league_id, dire_team_id, CASE WHEN NOT radiant_win THEN 'won' WHEN radiant_win THEN 'lost' END
    FROM pro_matches_fact WHERE dire_team_id IS NOT NULL
), per AS (
    SELECT l.tier, s.team_id, count(*) AS matches, count(*) FILTER (WHERE result = 'won') AS wins,
           count(*) FILTER (WHERE result = 'lost') AS losses, count(*) FILTER (WHERE result IS NULL) AS undecided
    FROM sides s LEFT JOIN leagues_dict l ON l.league_id = s.league_id
    GROUP BY l.tier, s.team_id
)
SELECT p.tier, p.team_id, t.name, p.matches, p.wins, p.losses, p.undecided,
       CASE WHEN p.wins + p.losses > 0 THEN p.wins / (p.wins + p.losses) END AS win_rate
FROM per p LEFT JOIN teams_dict t ON t.team_id = p.team_id
