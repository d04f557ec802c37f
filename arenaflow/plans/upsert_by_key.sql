-- teams_dict from the stored packages with freshly fetched teams upserted by team id.
WITH target_packages AS (
    SELECT uid, job_id, load_date, package_number, package
    FROM stored_packages
    WHERE table_name = 'teams'
      AND CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), target_records AS (
    SELECT 0 AS added, p.load_date, p.job_id, p.package_number, p.uid, CAST(e.key AS BIGINT) AS position,
           CAST(NULL AS TIMESTAMP) AS batch_end, CAST(NULL AS VARCHAR) AS job_key, CAST(NULL AS BIGINT) AS ordinal,
           CAST(NULL AS BIGINT) AS parent_id, e.value AS rec
    FROM target_packages p, json_each(p.package) e
),
target_typed AS (
    SELECT
           CASE WHEN json_type(rec, '$."team_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."team_id"') AS BIGINT) WHEN json_type(rec, '$."team_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."team_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."team_id"') AS BIGINT) END AS team_id,
           CASE WHEN json_type(rec, '$."name"') = 'VARCHAR' THEN json_extract_string(rec, '$."name"') END AS name,
           CASE WHEN json_type(rec, '$."wins"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) WHEN json_type(rec, '$."wins"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."wins"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) END AS wins,
           CASE WHEN json_type(rec, '$."losses"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."losses"') AS BIGINT) WHEN json_type(rec, '$."losses"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."losses"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."losses"') AS BIGINT) END AS losses,
           CASE WHEN json_type(rec, '$."rating"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(rec, '$."rating"') AS DOUBLE) WHEN json_type(rec, '$."rating"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."rating"'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(rec, '$."rating"') AS DOUBLE) END AS rating,
           added, batch_end, job_key, ordinal, load_date, job_id, package_number, uid, position
    FROM (SELECT * FROM target_records) r
    WHERE json_type(rec) = 'OBJECT'
), target AS (
    SELECT team_id, name, wins, losses, rating FROM target_typed
    WHERE team_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY added DESC, batch_end DESC NULLS LAST, job_key DESC NULLS LAST, ordinal DESC NULLS LAST, load_date DESC NULLS LAST, job_id DESC NULLS LAST, package_number DESC NULLS LAST, uid DESC NULLS LAST, position DESC NULLS LAST) = 1
),

incoming_responses AS (
    SELECT DISTINCT job_uid, url, start_time, end_time, table_name, parent_id, body FROM api_responses
    WHERE ok AND table_name = 'teams'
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
    SELECT CASE WHEN json_type(rec, '$."team_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."team_id"') AS BIGINT) WHEN json_type(rec, '$."team_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."team_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."team_id"') AS BIGINT) END AS team_id,
           CASE WHEN json_type(rec, '$."name"') = 'VARCHAR' THEN json_extract_string(rec, '$."name"') END AS name,
           CASE WHEN json_type(rec, '$."wins"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) WHEN json_type(rec, '$."wins"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."wins"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."wins"') AS BIGINT) END AS wins,
           CASE WHEN json_type(rec, '$."losses"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(rec, '$."losses"') AS BIGINT) WHEN json_type(rec, '$."losses"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."losses"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$."losses"') AS BIGINT) END AS losses,
           CASE WHEN json_type(rec, '$."rating"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(rec, '$."rating"') AS DOUBLE) WHEN json_type(rec, '$."rating"') = 'VARCHAR' AND regexp_full_match(json_extract_string(rec, '$."rating"'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(rec, '$."rating"') AS DOUBLE) END AS rating
    FROM incoming_records WHERE json_type(rec) = 'OBJECT'
    QUALIFY team_id IS NOT NULL AND row_number() OVER (PARTITION BY team_id
        ORDER BY end_time DESC, start_time DESC, lower(job_uid) DESC, url DESC, position DESC) = 1
)
SELECT coalesce(i.team_id, t.team_id) AS team_id,
       CASE WHEN i.team_id IS NOT NULL THEN i.name ELSE t.name END AS name,
       CASE WHEN i.team_id IS NOT NULL THEN i.wins ELSE t.wins END AS wins,
       CASE WHEN i.team_id IS NOT NULL THEN i.losses ELSE t.losses END AS losses,
       CASE WHEN i.team_id IS NOT NULL THEN i.rating ELSE t.rating END AS rating,
       CASE WHEN i.team_id IS NOT NULL AND t.team_id IS NOT NULL THEN 'updated'
            WHEN i.team_id IS NOT NULL THEN 'inserted' ELSE 'kept' END AS change
FROM target t FULL OUTER JOIN incoming i ON i.team_id = t.team_id
