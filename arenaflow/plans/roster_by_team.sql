-- The players registered to each team.
WITH teams_dict_packages AS (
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
),
pro_players_dict_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'pro_players' AND (load_date IS NULL OR load_date >= TIMESTAMP '2026-07-03 00:00:00')
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), pro_players_dict_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM pro_players_dict_packages p, json_each(p.package) e
),
pro_players_dict_ranked AS (
    SELECT lower(trim(job_uid)) AS job_key, table_name, url, parent_id, body,
           row_number() OVER (PARTITION BY lower(trim(job_uid)), table_name, url
                              ORDER BY end_time DESC, body DESC NULLS LAST) AS rk
    FROM api_responses WHERE ok AND table_name = 'pro_players'
), pro_players_dict_winners AS (
    SELECT job_key, url, parent_id, body, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS shape
    FROM pro_players_dict_ranked WHERE rk = 1
), pro_players_dict_batch_end AS (
    SELECT lower(trim(job_uid)) AS job_key, max(end_time) AS batch_end FROM api_responses
    WHERE table_name = 'pro_players' GROUP BY 1
), pro_players_dict_fetched AS (
    SELECT w.job_key, w.url, w.parent_id, CAST(e.key AS BIGINT) AS position, e.value AS rec
    FROM pro_players_dict_winners w, json_each(w.body) e WHERE w.shape = 'ARRAY'
    UNION ALL
    SELECT job_key, url, parent_id, 0 AS position, CAST(body AS JSON) AS rec FROM pro_players_dict_winners WHERE shape = 'OBJECT'
), pro_players_dict_new_records AS (
    SELECT 1 AS added, CAST(NULL AS TIMESTAMP) AS load_date, CAST(NULL AS BIGINT) AS job_id,
           CAST(NULL AS BIGINT) AS package_number, CAST(NULL AS VARCHAR) AS uid, CAST(NULL AS BIGINT) AS position,
           b.batch_end, f.job_key,
           row_number() OVER (PARTITION BY f.job_key ORDER BY f.parent_id NULLS FIRST, f.url, f.position) AS ordinal,
           f.parent_id, f.rec
    FROM pro_players_dict_fetched f JOIN pro_players_dict_batch_end b ON b.job_key = f.job_key
),
pro_players_dict_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."account_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."account_id"') AS BIGINT) WHEN json_type(rec, '$."account_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."account_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."account_id"') AS BIGINT) END AS account_id,
           CASE WHEN json_type(rec, '$."name"') = 'VARCHAR' THEN json_extract_string(rec, '$."name"') END AS name,
           CASE WHEN json_type(rec, '$."team_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."team_id"') AS BIGINT) WHEN json_type(rec, '$."team_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."team_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."team_id"') AS BIGINT) END AS team_id,
           CASE WHEN json_type(rec, '$."personaname"') = 'VARCHAR' THEN json_extract_string(rec, '$."personaname"') END AS nick,
           CASE WHEN json_type(rec, '$."fh_unavailable"') = 'BOOLEAN' THEN json_extract_string(rec, '$."fh_unavailable"') = 'true' END AS fh_unavailable,
           CASE WHEN json_type(rec, '$."full_history_time"') = 'VARCHAR' THEN json_extract_string(rec, '$."full_history_time"') END AS full_history_time,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM pro_players_dict_records UNION ALL SELECT * FROM pro_players_dict_new_records) r
    WHERE json_type(rec) = 'OBJECT'
), pro_players_dict AS (
    SELECT account_id, name, team_id, nick, fh_unavailable, full_history_time FROM pro_players_dict_typed
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
)
SELECT t.team_id, t.name,
       (SELECT count(*) FROM pro_players_dict p WHERE p.team_id = t.team_id) AS n_players,
       coalesce((SELECT list(p.account_id ORDER BY p.account_id) FROM pro_players_dict p WHERE p.team_id = t.team_id),
                CAST([] AS BIGINT[])) AS account_ids
FROM teams_dict t
