-- Packages of the data of each distinct extract-stage envelope line, of the size the line names.
WITH firsts AS (
    SELECT line, min(seq) AS seq FROM envelope_lines GROUP BY line
), objects AS (
    SELECT seq, CAST(line AS JSON) AS env FROM firsts
    WHERE json_valid(line) AND CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT'
), extracts AS (
    SELECT seq, env, CASE WHEN json_type(json_extract(env, '$."meta"'), '$."data_package_size"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(json_extract(env, '$."meta"'), '$."data_package_size"') AS BIGINT) WHEN json_type(json_extract(env, '$."meta"'), '$."data_package_size"') = 'VARCHAR' AND regexp_full_match(json_extract_string(json_extract(env, '$."meta"'), '$."data_package_size"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(json_extract(env, '$."meta"'), '$."data_package_size"') AS BIGINT) END AS size, CASE WHEN json_type(json_extract(env, '$."meta"'), '$."table_name"') = 'VARCHAR' THEN json_extract_string(json_extract(env, '$."meta"'), '$."table_name"') END AS table_name,
           CASE WHEN json_type(json_extract(env, '$."meta"'), '$."job_uid"') = 'VARCHAR' THEN json_extract_string(json_extract(env, '$."meta"'), '$."job_uid"') END AS job_uid, json_type(env, '$."data"') AS shape
    FROM objects
    WHERE json_type(env, '$."stage"') = 'VARCHAR' AND json_extract_string(env, '$."stage"') = 'extract'
), usable AS (
    SELECT * FROM extracts WHERE size >= 1 AND shape IN ('ARRAY', 'OBJECT')
), elements AS (
    SELECT u.seq, u.size, u.table_name, u.job_uid, CAST(e.key AS BIGINT) AS position, e.value AS rec
    FROM usable u, json_each(json_extract(u.env, '$."data"')) e WHERE u.shape = 'ARRAY'
    UNION ALL
    SELECT seq, size, table_name, job_uid, 0, json_extract(env, '$."data"') FROM usable WHERE shape = 'OBJECT'
), counts AS (
    SELECT seq, count(*) AS n FROM elements GROUP BY seq
), packages AS (
    SELECT seq, position // size AS package_number, any_value(table_name) AS table_name, any_value(job_uid) AS job_uid,
           any_value(size) AS size, CAST(list(rec ORDER BY position) AS JSON) AS package
    FROM elements GROUP BY seq, position // size
), ids AS (
    SELECT lower(trim(uid)) AS job_key, min(id) AS job_id FROM etl_jobs GROUP BY 1
)
SELECT p.seq, p.package_number, p.table_name, i.job_id, (c.n + p.size - 1) // p.size AS packages_total,
       CAST(p.package AS VARCHAR) AS package
FROM packages p JOIN counts c ON c.seq = p.seq LEFT JOIN ids i ON i.job_key = lower(trim(p.job_uid))
