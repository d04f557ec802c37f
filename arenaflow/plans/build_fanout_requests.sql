-- Requests: one per fixed url, one per parent key known to the loaded warehouse for each <id> url.
WITH pro_matches_fact_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'pro_matches'
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), pro_matches_fact_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM pro_matches_fact_packages p, json_each(p.package) e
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
    FROM (SELECT * FROM pro_matches_fact_records) r
    WHERE json_type(rec) = 'OBJECT'
), pro_matches_fact AS (
    SELECT match_id, league_id, start_time, duration, series_type, radiant_win, radiant_team_id, dire_team_id, radiant_score, dire_score FROM pro_matches_fact_typed
    WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
),
pro_players_dict_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'pro_players'
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), pro_players_dict_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM pro_players_dict_packages p, json_each(p.package) e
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
    FROM (SELECT * FROM pro_players_dict_records) r
    WHERE json_type(rec) = 'OBJECT'
), pro_players_dict AS (
    SELECT account_id, name, team_id, nick, fh_unavailable, full_history_time FROM pro_players_dict_typed
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
),
heroes_feed_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'heroes'
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), heroes_feed_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM heroes_feed_packages p, json_each(p.package) e
),
heroes_feed_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."id"') AS BIGINT) WHEN json_type(rec, '$."id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."id"') AS BIGINT) END AS hero_id,
           CASE WHEN json_type(rec, '$."primary_attr"') = 'VARCHAR' THEN json_extract_string(rec, '$."primary_attr"') END AS primary_attr,
           CASE WHEN json_type(rec, '$."localized_name"') = 'VARCHAR' THEN json_extract_string(rec, '$."localized_name"') END AS localized_name,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM heroes_feed_records) r
    WHERE json_type(rec) = 'OBJECT'
), heroes_feed AS (
    SELECT hero_id, primary_attr, localized_name FROM heroes_feed_typed
    WHERE hero_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hero_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
),
stats_feed_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'hero_stats'
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), stats_feed_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM stats_feed_packages p, json_each(p.package) e
),
stats_feed_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."id"') AS BIGINT) WHEN json_type(rec, '$."id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."id"') AS BIGINT) END AS hero_id,
           CASE WHEN json_type(rec, '$."pro_ban"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."pro_ban"') AS BIGINT) WHEN json_type(rec, '$."pro_ban"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."pro_ban"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."pro_ban"') AS BIGINT) END AS pro_ban,
           CASE WHEN json_type(rec, '$."pro_win"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."pro_win"') AS BIGINT) WHEN json_type(rec, '$."pro_win"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."pro_win"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."pro_win"') AS BIGINT) END AS pro_win,
           CASE WHEN json_type(rec, '$."pro_pick"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."pro_pick"') AS BIGINT) WHEN json_type(rec, '$."pro_pick"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."pro_pick"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."pro_pick"') AS BIGINT) END AS pro_pick,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM stats_feed_records) r
    WHERE json_type(rec) = 'OBJECT'
), stats_feed AS (
    SELECT hero_id, pro_ban, pro_win, pro_pick FROM stats_feed_typed
    WHERE hero_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hero_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
),
heroes_dict AS (
    SELECT coalesce(h.hero_id, s.hero_id) AS hero_id, h.primary_attr, h.localized_name, s.pro_ban, s.pro_win, s.pro_pick
    FROM heroes_feed h FULL OUTER JOIN stats_feed s ON h.hero_id = s.hero_id
)
, parents AS (
    SELECT DISTINCT 'matches' AS table_name, match_id AS parent_id FROM pro_matches_fact WHERE match_id IS NOT NULL
    UNION
    SELECT DISTINCT 'pro_players_heroes', account_id FROM pro_players_dict WHERE account_id IS NOT NULL
    UNION
    SELECT DISTINCT 'heroes_matchups', hero_id FROM heroes_dict WHERE hero_id IS NOT NULL
)
SELECT url, priority, table_name, CAST(NULL AS BIGINT) AS parent_id FROM api_sources WHERE NOT contains(url, '<id>')
UNION ALL
SELECT replace(s.url, '<id>', CAST(p.parent_id AS VARCHAR)) AS url, s.priority, s.table_name, p.parent_id
FROM api_sources s JOIN parents p ON p.table_name = s.table_name WHERE contains(s.url, '<id>')
