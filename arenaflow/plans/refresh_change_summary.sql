-- Per warehouse table: keys the refresh inserted, removed, updated or left unchanged.
WITH teams_dict_before_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'teams'
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), teams_dict_before_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM teams_dict_before_packages p, json_each(p.package) e
),
teams_dict_before_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."team_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."team_id"') AS BIGINT) WHEN json_type(rec, '$."team_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."team_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."team_id"') AS BIGINT) END AS team_id,
           CASE WHEN json_type(rec, '$."name"') = 'VARCHAR' THEN json_extract_string(rec, '$."name"') END AS name,
           CASE WHEN json_type(rec, '$."wins"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) WHEN json_type(rec, '$."wins"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."wins"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) END AS wins,
           CASE WHEN json_type(rec, '$."losses"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."losses"') AS BIGINT) WHEN json_type(rec, '$."losses"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."losses"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."losses"') AS BIGINT) END AS losses,
           CASE WHEN json_type(rec, '$."rating"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(rec, '$."rating"') AS DOUBLE) WHEN json_type(rec, '$."rating"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."rating"'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(rec, '$."rating"') AS DOUBLE) END AS rating,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM teams_dict_before_records) r
    WHERE json_type(rec) = 'OBJECT'
), teams_dict_before AS (
    SELECT team_id, name, wins, losses, rating FROM teams_dict_before_typed
    WHERE team_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
),
pro_players_dict_before_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'pro_players'
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), pro_players_dict_before_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM pro_players_dict_before_packages p, json_each(p.package) e
),
pro_players_dict_before_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."account_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."account_id"') AS BIGINT) WHEN json_type(rec, '$."account_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."account_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."account_id"') AS BIGINT) END AS account_id,
           CASE WHEN json_type(rec, '$."name"') = 'VARCHAR' THEN json_extract_string(rec, '$."name"') END AS name,
           CASE WHEN json_type(rec, '$."team_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."team_id"') AS BIGINT) WHEN json_type(rec, '$."team_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."team_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."team_id"') AS BIGINT) END AS team_id,
           CASE WHEN json_type(rec, '$."personaname"') = 'VARCHAR' THEN json_extract_string(rec, '$."personaname"') END AS nick,
           CASE WHEN json_type(rec, '$."fh_unavailable"') = 'BOOLEAN' THEN json_extract_string(rec, '$."fh_unavailable"') = 'true' END AS fh_unavailable,
           CASE WHEN json_type(rec, '$."full_history_time"') = 'VARCHAR' THEN json_extract_string(rec, '$."full_history_time"') END AS full_history_time,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM pro_players_dict_before_records) r
    WHERE json_type(rec) = 'OBJECT'
), pro_players_dict_before AS (
    SELECT account_id, name, team_id, nick, fh_unavailable, full_history_time FROM pro_players_dict_before_typed
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
),
leagues_dict_before_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'leagues'
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), leagues_dict_before_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM leagues_dict_before_packages p, json_each(p.package) e
),
leagues_dict_before_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."leagueid"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."leagueid"') AS BIGINT) WHEN json_type(rec, '$."leagueid"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."leagueid"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."leagueid"') AS BIGINT) END AS league_id,
           CASE WHEN json_type(rec, '$."name"') = 'VARCHAR' THEN json_extract_string(rec, '$."name"') END AS name,
           CASE WHEN json_type(rec, '$."tier"') = 'VARCHAR' THEN json_extract_string(rec, '$."tier"') END AS tier,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM leagues_dict_before_records) r
    WHERE json_type(rec) = 'OBJECT'
), leagues_dict_before AS (
    SELECT league_id, name, tier FROM leagues_dict_before_typed
    WHERE league_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
),
heroes_feed_before_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'heroes'
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), heroes_feed_before_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM heroes_feed_before_packages p, json_each(p.package) e
),
heroes_feed_before_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."id"') AS BIGINT) WHEN json_type(rec, '$."id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."id"') AS BIGINT) END AS hero_id,
           CASE WHEN json_type(rec, '$."primary_attr"') = 'VARCHAR' THEN json_extract_string(rec, '$."primary_attr"') END AS primary_attr,
           CASE WHEN json_type(rec, '$."localized_name"') = 'VARCHAR' THEN json_extract_string(rec, '$."localized_name"') END AS localized_name,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM heroes_feed_before_records) r
    WHERE json_type(rec) = 'OBJECT'
), heroes_feed_before AS (
    SELECT hero_id, primary_attr, localized_name FROM heroes_feed_before_typed
    WHERE hero_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hero_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
),
stats_feed_before_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'hero_stats'
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), stats_feed_before_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM stats_feed_before_packages p, json_each(p.package) e
),
stats_feed_before_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."id"') AS BIGINT) WHEN json_type(rec, '$."id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."id"') AS BIGINT) END AS hero_id,
           CASE WHEN json_type(rec, '$."pro_ban"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."pro_ban"') AS BIGINT) WHEN json_type(rec, '$."pro_ban"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."pro_ban"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."pro_ban"') AS BIGINT) END AS pro_ban,
           CASE WHEN json_type(rec, '$."pro_win"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."pro_win"') AS BIGINT) WHEN json_type(rec, '$."pro_win"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."pro_win"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."pro_win"') AS BIGINT) END AS pro_win,
           CASE WHEN json_type(rec, '$."pro_pick"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."pro_pick"') AS BIGINT) WHEN json_type(rec, '$."pro_pick"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."pro_pick"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."pro_pick"') AS BIGINT) END AS pro_pick,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM stats_feed_before_records) r
    WHERE json_type(rec) = 'OBJECT'
), stats_feed_before AS (
    SELECT hero_id, pro_ban, pro_win, pro_pick FROM stats_feed_before_typed
    WHERE hero_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hero_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
),
heroes_dict_before AS (
    SELECT coalesce(h.hero_id, s.hero_id) AS hero_id, h.primary_attr, h.localized_name, s.pro_ban, s.pro_win, s.pro_pick
    FROM heroes_feed_before h FULL OUTER JOIN stats_feed_before s ON h.hero_id = s.hero_id
),
pro_matches_fact_before_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'pro_matches'
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), pro_matches_fact_before_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM pro_matches_fact_before_packages p, json_each(p.package) e
),
pro_matches_fact_before_typed AS (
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
    FROM (SELECT * FROM pro_matches_fact_before_records) r
    WHERE json_type(rec) = 'OBJECT'
), pro_matches_fact_before AS (
    SELECT match_id, league_id, start_time, duration, series_type, radiant_win, radiant_team_id, dire_team_id, radiant_score, dire_score FROM pro_matches_fact_before_typed
    WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
),
matches_dim_before_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'matches'
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), matches_dim_before_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM matches_dim_before_packages p, json_each(p.package) e
),
matches_dim_before_typed AS (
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
    FROM (SELECT * FROM matches_dim_before_records) r
    WHERE json_type(rec) = 'OBJECT'
), matches_dim_before AS (
    SELECT match_id, league_id, patch, region, first_blood_time, picks_bans, radiant_xp_adv, radiant_gold_adv FROM matches_dim_before_typed
    WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
),
pro_players_heroes_dim_before_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'pro_players_heroes'
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), pro_players_heroes_dim_before_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM pro_players_heroes_dim_before_packages p, json_each(p.package) e
),
pro_players_heroes_dim_before_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."<id>"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."<id>"') AS BIGINT) WHEN json_type(rec, '$."<id>"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."<id>"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."<id>"') AS BIGINT) END AS account_id,
           CASE WHEN json_type(rec, '$."hero_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."hero_id"') AS BIGINT) WHEN json_type(rec, '$."hero_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."hero_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."hero_id"') AS BIGINT) END AS hero_id,
           CASE WHEN json_type(rec, '$."games"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."games"') AS BIGINT) WHEN json_type(rec, '$."games"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."games"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."games"') AS BIGINT) END AS games,
           CASE WHEN json_type(rec, '$."wins"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) WHEN json_type(rec, '$."wins"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."wins"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) END AS wins,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM pro_players_heroes_dim_before_records) r
    WHERE json_type(rec) = 'OBJECT'
), pro_players_heroes_dim_before AS (
    SELECT account_id, hero_id, games, wins FROM pro_players_heroes_dim_before_typed
    WHERE account_id IS NOT NULL AND hero_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, hero_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
),
heroes_matchups_dim_before_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'heroes_matchups'
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), heroes_matchups_dim_before_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM heroes_matchups_dim_before_packages p, json_each(p.package) e
),
heroes_matchups_dim_before_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."<id>"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."<id>"') AS BIGINT) WHEN json_type(rec, '$."<id>"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."<id>"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."<id>"') AS BIGINT) END AS parent_hero_id,
           CASE WHEN json_type(rec, '$."hero_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."hero_id"') AS BIGINT) WHEN json_type(rec, '$."hero_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."hero_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."hero_id"') AS BIGINT) END AS hero_id,
           CASE WHEN json_type(rec, '$."games_played"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."games_played"') AS BIGINT) WHEN json_type(rec, '$."games_played"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."games_played"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."games_played"') AS BIGINT) END AS games_played,
           CASE WHEN json_type(rec, '$."wins"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) WHEN json_type(rec, '$."wins"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."wins"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) END AS wins,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM heroes_matchups_dim_before_records) r
    WHERE json_type(rec) = 'OBJECT'
), heroes_matchups_dim_before AS (
    SELECT parent_hero_id, hero_id, games_played, wins FROM heroes_matchups_dim_before_typed
    WHERE parent_hero_id IS NOT NULL AND hero_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent_hero_id, hero_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
),
teams_dict_after_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'teams' AND (load_date IS NULL OR load_date >= TIMESTAMP '2026-07-03 00:00:00')
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), teams_dict_after_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM teams_dict_after_packages p, json_each(p.package) e
),
teams_dict_after_ranked AS (
    SELECT lower(trim(job_uid)) AS job_key, table_name, url, parent_id, body,
           row_number() OVER (PARTITION BY lower(trim(job_uid)), table_name, url
                              ORDER BY end_time DESC, body DESC NULLS LAST) AS rk
    FROM api_responses WHERE ok AND table_name = 'teams'
), teams_dict_after_winners AS (
    SELECT job_key, url, parent_id, body, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS shape
    FROM teams_dict_after_ranked WHERE rk = 1
), teams_dict_after_batch_end AS (
    SELECT lower(trim(job_uid)) AS job_key, max(end_time) AS batch_end FROM api_responses
    WHERE table_name = 'teams' GROUP BY 1
), teams_dict_after_fetched AS (
    SELECT w.job_key, w.url, w.parent_id, CAST(e.key AS BIGINT) AS position, e.value AS rec
    FROM teams_dict_after_winners w, json_each(w.body) e WHERE w.shape = 'ARRAY'
    UNION ALL
    SELECT job_key, url, parent_id, 0 AS position, CAST(body AS JSON) AS rec FROM teams_dict_after_winners WHERE shape = 'OBJECT'
), teams_dict_after_new_records AS (
    SELECT 1 AS added, CAST(NULL AS TIMESTAMP) AS load_date, CAST(NULL AS BIGINT) AS job_id,
           CAST(NULL AS BIGINT) AS package_number, CAST(NULL AS VARCHAR) AS uid, CAST(NULL AS BIGINT) AS position,
           b.batch_end, f.job_key,
           row_number() OVER (PARTITION BY f.job_key ORDER BY f.parent_id NULLS FIRST, f.url, f.position) AS ordinal,
           f.parent_id, f.rec
    FROM teams_dict_after_fetched f JOIN teams_dict_after_batch_end b ON b.job_key = f.job_key
),
teams_dict_after_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."team_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."team_id"') AS BIGINT) WHEN json_type(rec, '$."team_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."team_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."team_id"') AS BIGINT) END AS team_id,
           CASE WHEN json_type(rec, '$."name"') = 'VARCHAR' THEN json_extract_string(rec, '$."name"') END AS name,
           CASE WHEN json_type(rec, '$."wins"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) WHEN json_type(rec, '$."wins"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."wins"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) END AS wins,
           CASE WHEN json_type(rec, '$."losses"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."losses"') AS BIGINT) WHEN json_type(rec, '$."losses"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."losses"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."losses"') AS BIGINT) END AS losses,
           CASE WHEN json_type(rec, '$."rating"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(rec, '$."rating"') AS DOUBLE) WHEN json_type(rec, '$."rating"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."rating"'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(rec, '$."rating"') AS DOUBLE) END AS rating,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM teams_dict_after_records UNION ALL SELECT * FROM teams_dict_after_new_records) r
    WHERE json_type(rec) = 'OBJECT'
), teams_dict_after AS (
    SELECT team_id, name, wins, losses, rating FROM teams_dict_after_typed
    WHERE team_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
),
pro_players_dict_after_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'pro_players' AND (load_date IS NULL OR load_date >= TIMESTAMP '2026-07-03 00:00:00')
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), pro_players_dict_after_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM pro_players_dict_after_packages p, json_each(p.package) e
),
pro_players_dict_after_ranked AS (
    SELECT lower(trim(job_uid)) AS job_key, table_name, url, parent_id, body,
           row_number() OVER (PARTITION BY lower(trim(job_uid)), table_name, url
                              ORDER BY end_time DESC, body DESC NULLS LAST) AS rk
    FROM api_responses WHERE ok AND table_name = 'pro_players'
), pro_players_dict_after_winners AS (
    SELECT job_key, url, parent_id, body, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS shape
    FROM pro_players_dict_after_ranked WHERE rk = 1
), pro_players_dict_after_batch_end AS (
    SELECT lower(trim(job_uid)) AS job_key, max(end_time) AS batch_end FROM api_responses
    WHERE table_name = 'pro_players' GROUP BY 1
), pro_players_dict_after_fetched AS (
    SELECT w.job_key, w.url, w.parent_id, CAST(e.key AS BIGINT) AS position, e.value AS rec
    FROM pro_players_dict_after_winners w, json_each(w.body) e WHERE w.shape = 'ARRAY'
    UNION ALL
    SELECT job_key, url, parent_id, 0 AS position, CAST(body AS JSON) AS rec FROM pro_players_dict_after_winners WHERE shape = 'OBJECT'
), pro_players_dict_after_new_records AS (
    SELECT 1 AS added, CAST(NULL AS TIMESTAMP) AS load_date, CAST(NULL AS BIGINT) AS job_id,
           CAST(NULL AS BIGINT) AS package_number, CAST(NULL AS VARCHAR) AS uid, CAST(NULL AS BIGINT) AS position,
           b.batch_end, f.job_key,
           row_number() OVER (PARTITION BY f.job_key ORDER BY f.parent_id NULLS FIRST, f.url, f.position) AS ordinal,
           f.parent_id, f.rec
    FROM pro_players_dict_after_fetched f JOIN pro_players_dict_after_batch_end b ON b.job_key = f.job_key
),
pro_players_dict_after_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."account_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."account_id"') AS BIGINT) WHEN json_type(rec, '$."account_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."account_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."account_id"') AS BIGINT) END AS account_id,
           CASE WHEN json_type(rec, '$."name"') = 'VARCHAR' THEN json_extract_string(rec, '$."name"') END AS name,
           CASE WHEN json_type(rec, '$."team_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."team_id"') AS BIGINT) WHEN json_type(rec, '$."team_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."team_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."team_id"') AS BIGINT) END AS team_id,
           CASE WHEN json_type(rec, '$."personaname"') = 'VARCHAR' THEN json_extract_string(rec, '$."personaname"') END AS nick,
           CASE WHEN json_type(rec, '$."fh_unavailable"') = 'BOOLEAN' THEN json_extract_string(rec, '$."fh_unavailable"') = 'true' END AS fh_unavailable,
           CASE WHEN json_type(rec, '$."full_history_time"') = 'VARCHAR' THEN json_extract_string(rec, '$."full_history_time"') END AS full_history_time,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM pro_players_dict_after_records UNION ALL SELECT * FROM pro_players_dict_after_new_records) r
    WHERE json_type(rec) = 'OBJECT'
), pro_players_dict_after AS (
    SELECT account_id, name, team_id, nick, fh_unavailable, full_history_time FROM pro_players_dict_after_typed
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
),
leagues_dict_after_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'leagues' AND (load_date IS NULL OR load_date >= TIMESTAMP '2026-07-03 00:00:00')
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), leagues_dict_after_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM leagues_dict_after_packages p, json_each(p.package) e
),
leagues_dict_after_ranked AS (
    SELECT lower(trim(job_uid)) AS job_key, table_name, url, parent_id, body,
           row_number() OVER (PARTITION BY lower(trim(job_uid)), table_name, url
                              ORDER BY end_time DESC, body DESC NULLS LAST) AS rk
    FROM api_responses WHERE ok AND table_name = 'leagues'
), leagues_dict_after_winners AS (
    SELECT job_key, url, parent_id, body, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS shape
    FROM leagues_dict_after_ranked WHERE rk = 1
), leagues_dict_after_batch_end AS (
    SELECT lower(trim(job_uid)) AS job_key, max(end_time) AS batch_end FROM api_responses
    WHERE table_name = 'leagues' GROUP BY 1
), leagues_dict_after_fetched AS (
    SELECT w.job_key, w.url, w.parent_id, CAST(e.key AS BIGINT) AS position, e.value AS rec
    FROM leagues_dict_after_winners w, json_each(w.body) e WHERE w.shape = 'ARRAY'
    UNION ALL
    SELECT job_key, url, parent_id, 0 AS position, CAST(body AS JSON) AS rec FROM leagues_dict_after_winners WHERE shape = 'OBJECT'
), leagues_dict_after_new_records AS (
    SELECT 1 AS added, CAST(NULL AS TIMESTAMP) AS load_date, CAST(NULL AS BIGINT) AS job_id,
           CAST(NULL AS BIGINT) AS package_number, CAST(NULL AS VARCHAR) AS uid, CAST(NULL AS BIGINT) AS position,
           b.batch_end, f.job_key,
           row_number() OVER (PARTITION BY f.job_key ORDER BY f.parent_id NULLS FIRST, f.url, f.position) AS ordinal,
           f.parent_id, f.rec
    FROM leagues_dict_after_fetched f JOIN leagues_dict_after_batch_end b ON b.job_key = f.job_key
),
leagues_dict_after_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."leagueid"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."leagueid"') AS BIGINT) WHEN json_type(rec, '$."leagueid"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."leagueid"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."leagueid"') AS BIGINT) END AS league_id,
           CASE WHEN json_type(rec, '$."name"') = 'VARCHAR' THEN json_extract_string(rec, '$."name"') END AS name,
           CASE WHEN json_type(rec, '$."tier"') = 'VARCHAR' THEN json_extract_string(rec, '$."tier"') END AS tier,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM leagues_dict_after_records UNION ALL SELECT * FROM leagues_dict_after_new_records) r
    WHERE json_type(rec) = 'OBJECT'
), leagues_dict_after AS (
    SELECT league_id, name, tier FROM leagues_dict_after_typed
    WHERE league_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
),
heroes_feed_after_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'heroes' AND (load_date IS NULL OR load_date >= TIMESTAMP '2026-07-03 00:00:00')
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), heroes_feed_after_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM heroes_feed_after_packages p, json_each(p.package) e
),
heroes_feed_after_ranked AS (
    SELECT lower(trim(job_uid)) AS job_key, table_name, url, parent_id, body,
           row_number() OVER (PARTITION BY lower(trim(job_uid)), table_name, url
                              ORDER BY end_time DESC, body DESC NULLS LAST) AS rk
    FROM api_responses WHERE ok AND table_name = 'heroes'
), heroes_feed_after_winners AS (
    SELECT job_key, url, parent_id, body, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS shape
    FROM heroes_feed_after_ranked WHERE rk = 1
), heroes_feed_after_batch_end AS (
    SELECT lower(trim(job_uid)) AS job_key, max(end_time) AS batch_end FROM api_responses
    WHERE table_name = 'heroes' GROUP BY 1
), heroes_feed_after_fetched AS (
    SELECT w.job_key, w.url, w.parent_id, CAST(e.key AS BIGINT) AS position, e.value AS rec
    FROM heroes_feed_after_winners w, json_each(w.body) e WHERE w.shape = 'ARRAY'
    UNION ALL
    SELECT job_key, url, parent_id, 0 AS position, CAST(body AS JSON) AS rec FROM heroes_feed_after_winners WHERE shape = 'OBJECT'
), heroes_feed_after_new_records AS (
    SELECT 1 AS added, CAST(NULL AS TIMESTAMP) AS load_date, CAST(NULL AS BIGINT) AS job_id,
           CAST(NULL AS BIGINT) AS package_number, CAST(NULL AS VARCHAR) AS uid, CAST(NULL AS BIGINT) AS position,
           b.batch_end, f.job_key,
           row_number() OVER (PARTITION BY f.job_key ORDER BY f.parent_id NULLS FIRST, f.url, f.position) AS ordinal,
           f.parent_id, f.rec
    FROM heroes_feed_after_fetched f JOIN heroes_feed_after_batch_end b ON b.job_key = f.job_key
),
heroes_feed_after_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."id"') AS BIGINT) WHEN json_type(rec, '$."id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."id"') AS BIGINT) END AS hero_id,
           CASE WHEN json_type(rec, '$."primary_attr"') = 'VARCHAR' THEN json_extract_string(rec, '$."primary_attr"') END AS primary_attr,
           CASE WHEN json_type(rec, '$."localized_name"') = 'VARCHAR' THEN json_extract_string(rec, '$."localized_name"') END AS localized_name,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM heroes_feed_after_records UNION ALL SELECT * FROM heroes_feed_after_new_records) r
    WHERE json_type(rec) = 'OBJECT'
), heroes_feed_after AS (
    SELECT hero_id, primary_attr, localized_name FROM heroes_feed_after_typed
    WHERE hero_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hero_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
),
stats_feed_after_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'hero_stats' AND (load_date IS NULL OR load_date >= TIMESTAMP '2026-07-03 00:00:00')
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), stats_feed_after_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM stats_feed_after_packages p, json_each(p.package) e
),
stats_feed_after_ranked AS (
    SELECT lower(trim(job_uid)) AS job_key, table_name, url, parent_id, body,
           row_number() OVER (PARTITION BY lower(trim(job_uid)), table_name, url
                              ORDER BY end_time DESC, body DESC NULLS LAST) AS rk
    FROM api_responses WHERE ok AND table_name = 'hero_stats'
), stats_feed_after_winners AS (
    SELECT job_key, url, parent_id, body, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS shape
    FROM stats_feed_after_ranked WHERE rk = 1
), stats_feed_after_batch_end AS (
    SELECT lower(trim(job_uid)) AS job_key, max(end_time) AS batch_end FROM api_responses
    WHERE table_name = 'hero_stats' GROUP BY 1
), stats_feed_after_fetched AS (
    SELECT w.job_key, w.url, w.parent_id, CAST(e.key AS BIGINT) AS position, e.value AS rec
    FROM stats_feed_after_winners w, json_each(w.body) e WHERE w.shape = 'ARRAY'
    UNION ALL
    SELECT job_key, url, parent_id, 0 AS position, CAST(body AS JSON) AS rec FROM stats_feed_after_winners WHERE shape = 'OBJECT'
), stats_feed_after_new_records AS (
    SELECT 1 AS added, CAST(NULL AS TIMESTAMP) AS load_date, CAST(NULL AS BIGINT) AS job_id,
           CAST(NULL AS BIGINT) AS package_number, CAST(NULL AS VARCHAR) AS uid, CAST(NULL AS BIGINT) AS position,
           b.batch_end, f.job_key,
           row_number() OVER (PARTITION BY f.job_key ORDER BY f.parent_id NULLS FIRST, f.url, f.position) AS ordinal,
           f.parent_id, f.rec
    FROM stats_feed_after_fetched f JOIN stats_feed_after_batch_end b ON b.job_key = f.job_key
),
stats_feed_after_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."id"') AS BIGINT) WHEN json_type(rec, '$."id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."id"') AS BIGINT) END AS hero_id,
           CASE WHEN json_type(rec, '$."pro_ban"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."pro_ban"') AS BIGINT) WHEN json_type(rec, '$."pro_ban"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."pro_ban"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."pro_ban"') AS BIGINT) END AS pro_ban,
           CASE WHEN json_type(rec, '$."pro_win"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."pro_win"') AS BIGINT) WHEN json_type(rec, '$."pro_win"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."pro_win"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."pro_win"') AS BIGINT) END AS pro_win,
           CASE WHEN json_type(rec, '$."pro_pick"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."pro_pick"') AS BIGINT) WHEN json_type(rec, '$."pro_pick"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."pro_pick"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."pro_pick"') AS BIGINT) END AS pro_pick,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM stats_feed_after_records UNION ALL SELECT * FROM stats_feed_after_new_records) r
    WHERE json_type(rec) = 'OBJECT'
), stats_feed_after AS (
    SELECT hero_id, pro_ban, pro_win, pro_pick FROM stats_feed_after_typed
    WHERE hero_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hero_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
),
heroes_dict_after AS (
    SELECT coalesce(h.hero_id, s.hero_id) AS hero_id, h.primary_attr, h.localized_name, s.pro_ban, s.pro_win, s.pro_pick
    FROM heroes_feed_after h FULL OUTER JOIN stats_feed_after s ON h.hero_id = s.hero_id
),
pro_matches_fact_after_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'pro_matches' AND (load_date IS NULL OR load_date >= TIMESTAMP '2026-07-03 00:00:00')
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), pro_matches_fact_after_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM pro_matches_fact_after_packages p, json_each(p.package) e
),
pro_matches_fact_after_ranked AS (
    SELECT lower(trim(job_uid)) AS job_key, table_name, url, parent_id, body,
           row_number() OVER (PARTITION BY lower(trim(job_uid)), table_name, url
                              ORDER BY end_time DESC, body DESC NULLS LAST) AS rk
    FROM api_responses WHERE ok AND table_name = 'pro_matches'
), pro_matches_fact_after_winners AS (
    SELECT job_key, url, parent_id, body, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS shape
    FROM pro_matches_fact_after_ranked WHERE rk = 1
), pro_matches_fact_after_batch_end AS (
    SELECT lower(trim(job_uid)) AS job_key, max(end_time) AS batch_end FROM api_responses
    WHERE table_name = 'pro_matches' GROUP BY 1
), pro_matches_fact_after_fetched AS (
    SELECT w.job_key, w.url, w.parent_id, CAST(e.key AS BIGINT) AS position, e.value AS rec
    FROM pro_matches_fact_after_winners w, json_each(w.body) e WHERE w.shape = 'ARRAY'
    UNION ALL
    SELECT job_key, url, parent_id, 0 AS position, CAST(body AS JSON) AS rec FROM pro_matches_fact_after_winners WHERE shape = 'OBJECT'
), pro_matches_fact_after_new_records AS (
    SELECT 1 AS added, CAST(NULL AS TIMESTAMP) AS load_date, CAST(NULL AS BIGINT) AS job_id,
           CAST(NULL AS BIGINT) AS package_number, CAST(NULL AS VARCHAR) AS uid, CAST(NULL AS BIGINT) AS position,
           b.batch_end, f.job_key,
           row_number() OVER (PARTITION BY f.job_key ORDER BY f.parent_id NULLS FIRST, f.url, f.position) AS ordinal,
           f.parent_id, f.rec
    FROM pro_matches_fact_after_fetched f JOIN pro_matches_fact_after_batch_end b ON b.job_key = f.job_key
),
pro_matches_fact_after_typed AS (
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
    FROM (SELECT * FROM pro_matches_fact_after_records UNION ALL SELECT * FROM pro_matches_fact_after_new_records) r
    WHERE json_type(rec) = 'OBJECT'
), pro_matches_fact_after AS (
    SELECT match_id, league_id, start_time, duration, series_type, radiant_win, radiant_team_id, dire_team_id, radiant_score, dire_score FROM pro_matches_fact_after_typed
    WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
),
matches_dim_after_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'matches' AND (load_date IS NULL OR load_date >= TIMESTAMP '2026-07-03 00:00:00')
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), matches_dim_after_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM matches_dim_after_packages p, json_each(p.package) e
),
matches_dim_after_ranked AS (
    SELECT lower(trim(job_uid)) AS job_key, table_name, url, parent_id, body,
           row_number() OVER (PARTITION BY lower(trim(job_uid)), table_name, url
                              ORDER BY end_time DESC, body DESC NULLS LAST) AS rk
    FROM api_responses WHERE ok AND table_name = 'matches'
), matches_dim_after_winners AS (
    SELECT job_key, url, parent_id, body, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS shape
    FROM matches_dim_after_ranked WHERE rk = 1
), matches_dim_after_batch_end AS (
    SELECT lower(trim(job_uid)) AS job_key, max(end_time) AS batch_end FROM api_responses
    WHERE table_name = 'matches' GROUP BY 1
), matches_dim_after_fetched AS (
    SELECT w.job_key, w.url, w.parent_id, CAST(e.key AS BIGINT) AS position, e.value AS rec
    FROM matches_dim_after_winners w, json_each(w.body) e WHERE w.shape = 'ARRAY'
    UNION ALL
    SELECT job_key, url, parent_id, 0 AS position, CAST(body AS JSON) AS rec FROM matches_dim_after_winners WHERE shape = 'OBJECT'
), matches_dim_after_new_records AS (
    SELECT 1 AS added, CAST(NULL AS TIMESTAMP) AS load_date, CAST(NULL AS BIGINT) AS job_id,
           CAST(NULL AS BIGINT) AS package_number, CAST(NULL AS VARCHAR) AS uid, CAST(NULL AS BIGINT) AS position,
           b.batch_end, f.job_key,
           row_number() OVER (PARTITION BY f.job_key ORDER BY f.parent_id NULLS FIRST, f.url, f.position) AS ordinal,
           f.parent_id, f.rec
    FROM matches_dim_after_fetched f JOIN matches_dim_after_batch_end b ON b.job_key = f.job_key
),
matches_dim_after_typed AS (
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
    FROM (SELECT * FROM matches_dim_after_records UNION ALL SELECT * FROM matches_dim_after_new_records) r
    WHERE json_type(rec) = 'OBJECT'
), matches_dim_after AS (
    SELECT match_id, league_id, patch, region, first_blood_time, picks_bans, radiant_xp_adv, radiant_gold_adv FROM matches_dim_after_typed
    WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
),
pro_players_heroes_dim_after_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'pro_players_heroes' AND (load_date IS NULL OR load_date >= TIMESTAMP '2026-07-03 00:00:00')
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), pro_players_heroes_dim_after_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM pro_players_heroes_dim_after_packages p, json_each(p.package) e
),
pro_players_heroes_dim_after_ranked AS (
    SELECT lower(trim(job_uid)) AS job_key, table_name, url, parent_id, body,
           row_number() OVER (PARTITION BY lower(trim(job_uid)), table_name, url
                              ORDER BY end_time DESC, body DESC NULLS LAST) AS rk
    FROM api_responses WHERE ok AND table_name = 'pro_players_heroes'
), pro_players_heroes_dim_after_winners AS (
    SELECT job_key, url, parent_id, body, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS shape
    FROM pro_players_heroes_dim_after_ranked WHERE rk = 1
), pro_players_heroes_dim_after_batch_end AS (
    SELECT lower(trim(job_uid)) AS job_key, max(end_time) AS batch_end FROM api_responses
    WHERE table_name = 'pro_players_heroes' GROUP BY 1
), pro_players_heroes_dim_after_fetched AS (
    SELECT w.job_key, w.url, w.parent_id, CAST(e.key AS BIGINT) AS position, e.value AS rec
    FROM pro_players_heroes_dim_after_winners w, json_each(w.body) e WHERE w.shape = 'ARRAY'
    UNION ALL
    SELECT job_key, url, parent_id, 0 AS position, CAST(body AS JSON) AS rec FROM pro_players_heroes_dim_after_winners WHERE shape = 'OBJECT'
), pro_players_heroes_dim_after_new_records AS (
    SELECT 1 AS added, CAST(NULL AS TIMESTAMP) AS load_date, CAST(NULL AS BIGINT) AS job_id,
           CAST(NULL AS BIGINT) AS package_number, CAST(NULL AS VARCHAR) AS uid, CAST(NULL AS BIGINT) AS position,
           b.batch_end, f.job_key,
           row_number() OVER (PARTITION BY f.job_key ORDER BY f.parent_id NULLS FIRST, f.url, f.position) AS ordinal,
           f.parent_id, f.rec
    FROM pro_players_heroes_dim_after_fetched f JOIN pro_players_heroes_dim_after_batch_end b ON b.job_key = f.job_key
),
pro_players_heroes_dim_after_typed AS (
    SELECT
           CASE WHEN added = 1 THEN parent_id ELSE CASE WHEN json_type(rec, '$."<id>"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."<id>"') AS BIGINT) WHEN json_type(rec, '$."<id>"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."<id>"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."<id>"') AS BIGINT) END END AS account_id,
           CASE WHEN json_type(rec, '$."hero_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."hero_id"') AS BIGINT) WHEN json_type(rec, '$."hero_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."hero_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."hero_id"') AS BIGINT) END AS hero_id,
           CASE WHEN json_type(rec, '$."games"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."games"') AS BIGINT) WHEN json_type(rec, '$."games"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."games"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."games"') AS BIGINT) END AS games,
           CASE WHEN json_type(rec, '$."wins"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) WHEN json_type(rec, '$."wins"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."wins"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) END AS wins,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM pro_players_heroes_dim_after_records UNION ALL SELECT * FROM pro_players_heroes_dim_after_new_records) r
    WHERE json_type(rec) = 'OBJECT'
), pro_players_heroes_dim_after AS (
    SELECT account_id, hero_id, games, wins FROM pro_players_heroes_dim_after_typed
    WHERE account_id IS NOT NULL AND hero_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, hero_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
),
heroes_matchups_dim_after_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'heroes_matchups' AND (load_date IS NULL OR load_date >= TIMESTAMP '2026-07-03 00:00:00')
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), heroes_matchups_dim_after_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM heroes_matchups_dim_after_packages p, json_each(p.package) e
),
heroes_matchups_dim_after_ranked AS (
    SELECT lower(trim(job_uid)) AS job_key, table_name, url, parent_id, body,
           row_number() OVER (PARTITION BY lower(trim(job_uid)), table_name, url
                              ORDER BY end_time DESC, body DESC NULLS LAST) AS rk
    FROM api_responses WHERE ok AND table_name = 'heroes_matchups'
), heroes_matchups_dim_after_winners AS (
    SELECT job_key, url, parent_id, body, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS shape
    FROM heroes_matchups_dim_after_ranked WHERE rk = 1
), heroes_matchups_dim_after_batch_end AS (
    SELECT lower(trim(job_uid)) AS job_key, max(end_time) AS batch_end FROM api_responses
    WHERE table_name = 'heroes_matchups' GROUP BY 1
), heroes_matchups_dim_after_fetched AS (
    SELECT w.job_key, w.url, w.parent_id, CAST(e.key AS BIGINT) AS position, e.value AS rec
    FROM heroes_matchups_dim_after_winners w, json_each(w.body) e WHERE w.shape = 'ARRAY'
    UNION ALL
    SELECT job_key, url, parent_id, 0 AS position, CAST(body AS JSON) AS rec FROM heroes_matchups_dim_after_winners WHERE shape = 'OBJECT'
), heroes_matchups_dim_after_new_records AS (
    SELECT 1 AS added, CAST(NULL AS TIMESTAMP) AS load_date, CAST(NULL AS BIGINT) AS job_id,
           CAST(NULL AS BIGINT) AS package_number, CAST(NULL AS VARCHAR) AS uid, CAST(NULL AS BIGINT) AS position,
           b.batch_end, f.job_key,
           row_number() OVER (PARTITION BY f.job_key ORDER BY f.parent_id NULLS FIRST, f.url, f.position) AS ordinal,
           f.parent_id, f.rec
    FROM heroes_matchups_dim_after_fetched f JOIN heroes_matchups_dim_after_batch_end b ON b.job_key = f.job_key
),
heroes_matchups_dim_after_typed AS (
    SELECT
           CASE WHEN added = 1 THEN parent_id ELSE CASE WHEN json_type(rec, '$."<id>"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."<id>"') AS BIGINT) WHEN json_type(rec, '$."<id>"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."<id>"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."<id>"') AS BIGINT) END END AS parent_hero_id,
           CASE WHEN json_type(rec, '$."hero_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."hero_id"') AS BIGINT) WHEN json_type(rec, '$."hero_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."hero_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."hero_id"') AS BIGINT) END AS hero_id,
           CASE WHEN json_type(rec, '$."games_played"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."games_played"') AS BIGINT) WHEN json_type(rec, '$."games_played"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."games_played"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."games_played"') AS BIGINT) END AS games_played,
           CASE WHEN json_type(rec, '$."wins"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) WHEN json_type(rec, '$."wins"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."wins"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) END AS wins,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM heroes_matchups_dim_after_records UNION ALL SELECT * FROM heroes_matchups_dim_after_new_records) r
    WHERE json_type(rec) = 'OBJECT'
), heroes_matchups_dim_after AS (
    SELECT parent_hero_id, hero_id, games_played, wins FROM heroes_matchups_dim_after_typed
    WHERE parent_hero_id IS NOT NULL AND hero_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent_hero_id, hero_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
)
SELECT 'teams_dict' AS table_name,
       (SELECT count(*) FROM teams_dict_after a WHERE NOT EXISTS (SELECT 1 FROM teams_dict_before b WHERE a.team_id = b.team_id)) AS inserted,
       (SELECT count(*) FROM teams_dict_before b WHERE NOT EXISTS (SELECT 1 FROM teams_dict_after a WHERE a.team_id = b.team_id)) AS removed,
       (SELECT count(*) FROM teams_dict_after a JOIN teams_dict_before b ON a.team_id = b.team_id WHERE NOT (a.name IS NOT DISTINCT FROM b.name AND a.wins IS NOT DISTINCT FROM b.wins AND a.losses IS NOT DISTINCT FROM b.losses AND a.rating IS NOT DISTINCT FROM b.rating)) AS updated,
       (SELECT count(*) FROM teams_dict_after a JOIN teams_dict_before b ON a.team_id = b.team_id WHERE a.name IS NOT DISTINCT FROM b.name AND a.wins IS NOT DISTINCT FROM b.wins AND a.losses IS NOT DISTINCT FROM b.losses AND a.rating IS NOT DISTINCT FROM b.rating) AS unchanged
UNION ALL
SELECT 'pro_players_dict' AS table_name,
       (SELECT count(*) FROM pro_players_dict_after a WHERE NOT EXISTS (SELECT 1 FROM pro_players_dict_before b WHERE a.account_id = b.account_id)) AS inserted,
       (SELECT count(*) FROM pro_players_dict_before b WHERE NOT EXISTS (SELECT 1 FROM pro_players_dict_after a WHERE a.account_id = b.account_id)) AS removed,
       (SELECT count(*) FROM pro_players_dict_after a JOIN pro_players_dict_before b ON a.account_id = b.account_id WHERE NOT (a.name IS NOT DISTINCT FROM b.name AND a.team_id IS NOT DISTINCT FROM b.team_id AND a.nick IS NOT DISTINCT FROM b.nick AND a.fh_unavailable IS NOT DISTINCT FROM b.fh_unavailable AND a.full_history_time IS NOT DISTINCT FROM b.full_history_time)) AS updated,
       (SELECT count(*) FROM pro_players_dict_after a JOIN pro_players_dict_before b ON a.account_id = b.account_id WHERE a.name IS NOT DISTINCT FROM b.name AND a.team_id IS NOT DISTINCT FROM b.team_id AND a.nick IS NOT DISTINCT FROM b.nick AND a.fh_unavailable IS NOT DISTINCT FROM b.fh_unavailable AND a.full_history_time IS NOT DISTINCT FROM b.full_history_time) AS unchanged
UNION ALL
SELECT 'leagues_dict' AS table_name,
       (SELECT count(*) FROM leagues_dict_after a WHERE NOT EXISTS (SELECT 1 FROM leagues_dict_before b WHERE a.league_id = b.league_id)) AS inserted,
       (SELECT count(*) FROM leagues_dict_before b WHERE NOT EXISTS (SELECT 1 FROM leagues_dict_after a WHERE a.league_id = b.league_id)) AS removed,
       (SELECT count(*) FROM leagues_dict_after a JOIN leagues_dict_before b ON a.league_id = b.league_id WHERE NOT (a.name IS NOT DISTINCT FROM b.name AND a.tier IS NOT DISTINCT FROM b.tier)) AS updated,
       (SELECT count(*) FROM leagues_dict_after a JOIN leagues_dict_before b ON a.league_id = b.league_id WHERE a.name IS NOT DISTINCT FROM b.name AND a.tier IS NOT DISTINCT FROM b.tier) AS unchanged
UNION ALL
SELECT 'heroes_dict' AS table_name,
       (SELECT count(*) FROM heroes_dict_after a WHERE NOT EXISTS (SELECT 1 FROM heroes_dict_before b WHERE a.hero_id = b.hero_id)) AS inserted,
       (SELECT count(*) FROM heroes_dict_before b WHERE NOT EXISTS (SELECT 1 FROM heroes_dict_after a WHERE a.hero_id = b.hero_id)) AS removed,
       (SELECT count(*) FROM heroes_dict_after a JOIN heroes_dict_before b ON a.hero_id = b.hero_id WHERE NOT (a.primary_attr IS NOT DISTINCT FROM b.primary_attr AND a.localized_name IS NOT DISTINCT FROM b.localized_name AND a.pro_ban IS NOT DISTINCT FROM b.pro_ban AND a.pro_win IS NOT DISTINCT FROM b.pro_win AND a.pro_pick IS NOT DISTINCT FROM b.pro_pick)) AS updated,
       (SELECT count(*) FROM heroes_dict_after a JOIN heroes_dict_before b ON a.hero_id = b.hero_id WHERE a.primary_attr IS NOT DISTINCT FROM b.primary_attr AND a.localized_name IS NOT DISTINCT FROM b.localized_name AND a.pro_ban IS NOT DISTINCT FROM b.pro_ban AND a.pro_win IS NOT DISTINCT FROM b.pro_win AND a.pro_pick IS NOT DISTINCT FROM b.pro_pick) AS unchanged
UNION ALL
SELECT 'pro_matches_fact' AS table_name,
       (SELECT count(*) FROM pro_matches_fact_after a WHERE NOT EXISTS (SELECT 1 FROM pro_matches_fact_before b WHERE a.match_id = b.match_id)) AS inserted,
       (SELECT count(*) FROM pro_matches_fact_before b WHERE NOT EXISTS (SELECT 1 FROM pro_matches_fact_after a WHERE a.match_id = b.match_id)) AS removed,
       (SELECT count(*) FROM pro_matches_fact_after a JOIN pro_matches_fact_before b ON a.match_id = b.match_id WHERE NOT (a.league_id IS NOT DISTINCT FROM b.league_id AND a.start_time IS NOT DISTINCT FROM b.start_time AND a.duration IS NOT DISTINCT FROM b.duration AND a.series_type IS NOT DISTINCT FROM b.series_type AND a.radiant_win IS NOT DISTINCT FROM b.radiant_win AND a.radiant_team_id IS NOT DISTINCT FROM b.radiant_team_id AND a.dire_team_id IS NOT DISTINCT FROM b.dire_team_id AND a.radiant_score IS NOT DISTINCT FROM b.radiant_score AND a.dire_score IS NOT DISTINCT FROM b.dire_score)) AS updated,
       (SELECT count(*) FROM pro_matches_fact_after a JOIN pro_matches_fact_before b ON a.match_id = b.match_id WHERE a.league_id IS NOT DISTINCT FROM b.league_id AND a.start_time IS NOT DISTINCT FROM b.start_time AND a.duration IS NOT DISTINCT FROM b.duration AND a.series_type IS NOT DISTINCT FROM b.series_type AND a.radiant_win IS NOT DISTINCT FROM b.radiant_win AND a.radiant_team_id IS NOT DISTINCT FROM b.radiant_team_id AND a.dire_team_id IS NOT DISTINCT FROM b.dire_team_id AND a.radiant_score IS NOT DISTINCT FROM b.radiant_score AND a.dire_score IS NOT DISTINCT FROM b.dire_score) AS unchanged
UNION ALL
SELECT 'matches_dim' AS table_name,
       (SELECT count(*) FROM matches_dim_after a WHERE NOT EXISTS (SELECT 1 FROM matches_dim_before b WHERE a.match_id = b.match_id)) AS inserted,
       (SELECT count(*) FROM matches_dim_before b WHERE NOT EXISTS (SELECT 1 FROM matches_dim_after a WHERE a.match_id = b.match_id)) AS removed,
       (SELECT count(*) FROM matches_dim_after a JOIN matches_dim_before b ON a.match_id = b.match_id WHERE NOT (a.league_id IS NOT DISTINCT FROM b.league_id AND a.patch IS NOT DISTINCT FROM b.patch AND a.region IS NOT DISTINCT FROM b.region AND a.first_blood_time IS NOT DISTINCT FROM b.first_blood_time AND (CAST(a.picks_bans AS JSON) = CAST(b.picks_bans AS JSON) OR (a.picks_bans IS NULL AND b.picks_bans IS NULL)) AND a.radiant_xp_adv IS NOT DISTINCT FROM b.radiant_xp_adv AND a.radiant_gold_adv IS NOT DISTINCT FROM b.radiant_gold_adv)) AS updated,
       (SELECT count(*) FROM matches_dim_after a JOIN matches_dim_before b ON a.match_id = b.match_id WHERE a.league_id IS NOT DISTINCT FROM b.league_id AND a.patch IS NOT DISTINCT FROM b.patch AND a.region IS NOT DISTINCT FROM b.region AND a.first_blood_time IS NOT DISTINCT FROM b.first_blood_time AND (CAST(a.picks_bans AS JSON) = CAST(b.picks_bans AS JSON) OR (a.picks_bans IS NULL AND b.picks_bans IS NULL)) AND a.radiant_xp_adv IS NOT DISTINCT FROM b.radiant_xp_adv AND a.radiant_gold_adv IS NOT DISTINCT FROM b.radiant_gold_adv) AS unchanged
UNION ALL
SELECT 'pro_players_heroes_dim' AS table_name,
       (SELECT count(*) FROM pro_players_heroes_dim_after a WHERE NOT EXISTS (SELECT 1 FROM pro_players_heroes_dim_before b WHERE a.account_id = b.account_id AND a.hero_id = b.hero_id)) AS inserted,
       (SELECT count(*) FROM pro_players_heroes_dim_before b WHERE NOT EXISTS (SELECT 1 FROM pro_players_heroes_dim_after a WHERE a.account_id = b.account_id AND a.hero_id = b.hero_id)) AS removed,
       (SELECT count(*) FROM pro_players_heroes_dim_after a JOIN pro_players_heroes_dim_before b ON a.account_id = b.account_id AND a.hero_id = b.hero_id WHERE NOT (a.games IS NOT DISTINCT FROM b.games AND a.wins IS NOT DISTINCT FROM b.wins)) AS updated,
       (SELECT count(*) FROM pro_players_heroes_dim_after a JOIN pro_players_heroes_dim_before b ON a.account_id = b.account_id AND a.hero_id = b.hero_id WHERE a.games IS NOT DISTINCT FROM b.games AND a.wins IS NOT DISTINCT FROM b.wins) AS unchanged
UNION ALL
SELECT 'heroes_matchups_dim' AS table_name,
       (SELECT count(*) FROM heroes_matchups_dim_after a WHERE NOT EXISTS (SELECT 1 FROM heroes_matchups_dim_before b WHERE a.parent_hero_id = b.parent_hero_id AND a.hero_id = b.hero_id)) AS inserted,
       (SELECT count(*) FROM heroes_matchups_dim_before b WHERE NOT EXISTS (SELECT 1 FROM heroes_matchups_dim_after a WHERE a.parent_hero_id = b.parent_hero_id AND a.hero_id = b.hero_id)) AS removed,
       (SELECT count(*) FROM heroes_matchups_dim_after a JOIN heroes_matchups_dim_before b ON a.parent_hero_id = b.parent_hero_id AND a.hero_id = b.hero_id WHERE NOT (a.games_played IS NOT DISTINCT FROM b.games_played AND a.wins IS NOT DISTINCT FROM b.wins)) AS updated,
       (SELECT count(*) FROM heroes_matchups_dim_after a JOIN heroes_matchups_dim_before b ON a.parent_hero_id = b.parent_hero_id AND a.hero_id = b.hero_id WHERE a.games_played IS NOT DISTINCT FROM b.games_played AND a.wins IS NOT DISTINCT FROM b.wins) AS unchanged
