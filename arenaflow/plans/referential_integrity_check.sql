-- Warehouse references (tables loaded from the stored packages) that point to no row.
WITH teams_dict_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'teams'
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), teams_dict_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM teams_dict_packages p, json_each(p.package) e
),
teams_dict_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."team_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."team_id"') AS BIGINT) WHEN json_type(rec, '$."team_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."team_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."team_id"') AS BIGINT) END AS team_id,
           CASE WHEN json_type(rec, '$."name"') = 'VARCHAR' THEN json_extract_string(rec, '$."name"') END AS name,
           CASE WHEN json_type(rec, '$."wins"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) WHEN json_type(rec, '$."wins"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."wins"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) END AS wins,
           CASE WHEN json_type(rec, '$."losses"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."losses"') AS BIGINT) WHEN json_type(rec, '$."losses"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."losses"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."losses"') AS BIGINT) END AS losses,
           CASE WHEN json_type(rec, '$."rating"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(rec, '$."rating"') AS DOUBLE) WHEN json_type(rec, '$."rating"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."rating"'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(rec, '$."rating"') AS DOUBLE) END AS rating,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM teams_dict_records) r
    WHERE json_type(rec) = 'OBJECT'
), teams_dict AS (
    SELECT team_id, name, wins, losses, rating FROM teams_dict_typed
    WHERE team_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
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
leagues_dict_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'leagues'
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), leagues_dict_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM leagues_dict_packages p, json_each(p.package) e
),
leagues_dict_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."leagueid"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."leagueid"') AS BIGINT) WHEN json_type(rec, '$."leagueid"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."leagueid"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."leagueid"') AS BIGINT) END AS league_id,
           CASE WHEN json_type(rec, '$."name"') = 'VARCHAR' THEN json_extract_string(rec, '$."name"') END AS name,
           CASE WHEN json_type(rec, '$."tier"') = 'VARCHAR' THEN json_extract_string(rec, '$."tier"') END AS tier,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM leagues_dict_records) r
    WHERE json_type(rec) = 'OBJECT'
), leagues_dict AS (
    SELECT league_id, name, tier FROM leagues_dict_typed
    WHERE league_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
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
),
pro_matches_fact_packages AS (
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
matches_dim_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'matches'
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), matches_dim_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM matches_dim_packages p, json_each(p.package) e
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
    FROM (SELECT * FROM matches_dim_records) r
    WHERE json_type(rec) = 'OBJECT'
), matches_dim AS (
    SELECT match_id, league_id, patch, region, first_blood_time, picks_bans, radiant_xp_adv, radiant_gold_adv FROM matches_dim_typed
    WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
),
pro_players_heroes_dim_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'pro_players_heroes'
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), pro_players_heroes_dim_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM pro_players_heroes_dim_packages p, json_each(p.package) e
),
pro_players_heroes_dim_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."<id>"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."<id>"') AS BIGINT) WHEN json_type(rec, '$."<id>"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."<id>"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."<id>"') AS BIGINT) END AS account_id,
           CASE WHEN json_type(rec, '$."hero_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."hero_id"') AS BIGINT) WHEN json_type(rec, '$."hero_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."hero_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."hero_id"') AS BIGINT) END AS hero_id,
           CASE WHEN json_type(rec, '$."games"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."games"') AS BIGINT) WHEN json_type(rec, '$."games"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."games"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."games"') AS BIGINT) END AS games,
           CASE WHEN json_type(rec, '$."wins"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) WHEN json_type(rec, '$."wins"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."wins"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) END AS wins,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM pro_players_heroes_dim_records) r
    WHERE json_type(rec) = 'OBJECT'
), pro_players_heroes_dim AS (
    SELECT account_id, hero_id, games, wins FROM pro_players_heroes_dim_typed
    WHERE account_id IS NOT NULL AND hero_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, hero_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
),
heroes_matchups_dim_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'heroes_matchups'
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), heroes_matchups_dim_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM heroes_matchups_dim_packages p, json_each(p.package) e
),
heroes_matchups_dim_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."<id>"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."<id>"') AS BIGINT) WHEN json_type(rec, '$."<id>"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."<id>"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."<id>"') AS BIGINT) END AS parent_hero_id,
           CASE WHEN json_type(rec, '$."hero_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."hero_id"') AS BIGINT) WHEN json_type(rec, '$."hero_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."hero_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."hero_id"') AS BIGINT) END AS hero_id,
           CASE WHEN json_type(rec, '$."games_played"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."games_played"') AS BIGINT) WHEN json_type(rec, '$."games_played"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."games_played"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."games_played"') AS BIGINT) END AS games_played,
           CASE WHEN json_type(rec, '$."wins"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) WHEN json_type(rec, '$."wins"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."wins"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) END AS wins,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM heroes_matchups_dim_records) r
    WHERE json_type(rec) = 'OBJECT'
), heroes_matchups_dim AS (
    SELECT parent_hero_id, hero_id, games_played, wins FROM heroes_matchups_dim_typed
    WHERE parent_hero_id IS NOT NULL AND hero_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent_hero_id, hero_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
)
SELECT 'match_league' AS relation, c.league_id AS missing_key, count(*) AS n_rows FROM pro_matches_fact c
WHERE c.league_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM leagues_dict p WHERE p.league_id = c.league_id) GROUP BY c.league_id
UNION ALL
SELECT 'match_radiant_team' AS relation, c.radiant_team_id AS missing_key, count(*) AS n_rows FROM pro_matches_fact c
WHERE c.radiant_team_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM teams_dict p WHERE p.team_id = c.radiant_team_id) GROUP BY c.radiant_team_id
UNION ALL
SELECT 'match_dire_team' AS relation, c.dire_team_id AS missing_key, count(*) AS n_rows FROM pro_matches_fact c
WHERE c.dire_team_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM teams_dict p WHERE p.team_id = c.dire_team_id) GROUP BY c.dire_team_id
UNION ALL
SELECT 'match_detail' AS relation, c.match_id AS missing_key, count(*) AS n_rows FROM pro_matches_fact c
WHERE c.match_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM matches_dim p WHERE p.match_id = c.match_id) GROUP BY c.match_id
UNION ALL
SELECT 'detail_league' AS relation, c.league_id AS missing_key, count(*) AS n_rows FROM matches_dim c
WHERE c.league_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM leagues_dict p WHERE p.league_id = c.league_id) GROUP BY c.league_id
UNION ALL
SELECT 'player_team' AS relation, c.team_id AS missing_key, count(*) AS n_rows FROM pro_players_dict c
WHERE c.team_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM teams_dict p WHERE p.team_id = c.team_id) GROUP BY c.team_id
UNION ALL
SELECT 'player_hero_player' AS relation, c.account_id AS missing_key, count(*) AS n_rows FROM pro_players_heroes_dim c
WHERE c.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pro_players_dict p WHERE p.account_id = c.account_id) GROUP BY c.account_id
UNION ALL
SELECT 'player_hero_hero' AS relation, c.hero_id AS missing_key, count(*) AS n_rows FROM pro_players_heroes_dim c
WHERE c.hero_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM heroes_dict p WHERE p.hero_id = c.hero_id) GROUP BY c.hero_id
UNION ALL
SELECT 'matchup_hero' AS relation, c.hero_id AS missing_key, count(*) AS n_rows FROM heroes_matchups_dim c
WHERE c.hero_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM heroes_dict p WHERE p.hero_id = c.hero_id) GROUP BY c.hero_id
UNION ALL
SELECT 'matchup_parent' AS relation, c.parent_hero_id AS missing_key, count(*) AS n_rows FROM heroes_matchups_dim c
WHERE c.parent_hero_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM heroes_dict p WHERE p.hero_id = c.parent_hero_id) GROUP BY c.parent_hero_id
