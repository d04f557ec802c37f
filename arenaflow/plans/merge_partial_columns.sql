-- heroes_dict with freshly fetched hero statistics replacing only the statistics columns.
WITH heroes_feed_packages AS (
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

incoming_responses AS (
    SELECT DISTINCT job_uid, url, start_time, end_time, table_name, parent_id, body FROM api_responses
    WHERE ok AND table_name = 'hero_stats'
), incoming_shaped AS (
    SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS shape FROM incoming_responses
), incoming_records AS (
    SELECT r.job_uid, r.url, r.start_time, r.end_time, r.table_name, r.parent_id, CAST(e.key AS BIGINT) AS position,
           e.value AS rec
    FROM incoming_shaped r, json_each(r.body) e WHERE r.shape = 'ARRAY'
    UNION ALL
    SELECT job_uid, url, start_time, end_time, table_name, parent_id, 0, CAST(body AS JSON) FROM incoming_shaped WHERE shape = 'OBJECT'
),
incoming AS (
    SELECT CASE WHEN json_type(rec, '$."id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."id"') AS BIGINT) WHEN json_type(rec, '$."id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."id"') AS BIGINT) END AS hero_id,
           CASE WHEN json_type(rec, '$."pro_ban"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."pro_ban"') AS BIGINT) WHEN json_type(rec, '$."pro_ban"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."pro_ban"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."pro_ban"') AS BIGINT) END AS pro_ban,
           CASE WHEN json_type(rec, '$."pro_win"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."pro_win"') AS BIGINT) WHEN json_type(rec, '$."pro_win"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."pro_win"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."pro_win"') AS BIGINT) END AS pro_win,
           CASE WHEN json_type(rec, '$."pro_pick"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."pro_pick"') AS BIGINT) WHEN json_type(rec, '$."pro_pick"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."pro_pick"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."pro_pick"') AS BIGINT) END AS pro_pick
    FROM incoming_records WHERE json_type(rec) = 'OBJECT'
    QUALIFY hero_id IS NOT NULL AND row_number() OVER (PARTITION BY hero_id
        ORDER BY end_time DESC, start_time DESC, lower(job_uid) DESC, url DESC, position DESC) = 1
)
SELECT coalesce(i.hero_id, t.hero_id) AS hero_id, t.primary_attr, t.localized_name,
       CASE WHEN i.hero_id IS NOT NULL THEN i.pro_ban ELSE t.pro_ban END AS pro_ban,
       CASE WHEN i.hero_id IS NOT NULL THEN i.pro_win ELSE t.pro_win END AS pro_win,
       CASE WHEN i.hero_id IS NOT NULL THEN i.pro_pick ELSE t.pro_pick END AS pro_pick
FROM heroes_dict t FULL OUTER JOIN incoming i ON i.hero_id = t.hero_id
