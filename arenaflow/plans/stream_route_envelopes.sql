-- Typed columns of every captured line that parses as a JSON object.
WITH objects AS (
    SELECT seq, CAST(line AS JSON) AS env FROM envelope_lines
    WHERE json_valid(line) AND CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT'
)
SELECT seq,
       CASE WHEN json_type(env, '$."stage"') = 'VARCHAR' THEN json_extract_string(env, '$."stage"') END AS stage,
       CASE WHEN json_type(env, '$."start_time"') = 'VARCHAR' THEN json_extract_string(env, '$."start_time"') END AS start_time,
       CASE WHEN json_type(env, '$."end_time"') = 'VARCHAR' THEN json_extract_string(env, '$."end_time"') END AS end_time,
       CAST(json_extract(env, '$."data"') AS VARCHAR) AS data,
       CAST(json_extract(env, '$."logs"') AS VARCHAR) AS logs,
       CASE WHEN json_type(env, '$."meta"."table_name"') = 'VARCHAR' THEN json_extract_string(env, '$."meta"."table_name"') END AS table_name,
       CASE WHEN json_type(env, '$."meta"."job_uid"') = 'VARCHAR' THEN json_extract_string(env, '$."meta"."job_uid"') END AS job_uid,
       CASE WHEN json_type(json_extract(env, '$."meta"'), '$."data_package_size"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(json_extract(env, '$."meta"'), '$."data_package_size"') AS BIGINT) WHEN json_type(json_extract(env, '$."meta"'), '$."data_package_size"') = 'VARCHAR' AND regexp_full_match(json_extract_string(json_extract(env, '$."meta"'), '$."data_package_size"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(json_extract(env, '$."meta"'), '$."data_package_size"') AS BIGINT) END AS data_package_size,
       CASE WHEN json_type(json_extract(env, '$."meta"'), '$."parent_id"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(json_extract(env, '$."meta"'), '$."parent_id"') AS BIGINT) WHEN json_type(json_extract(env, '$."meta"'), '$."parent_id"') = 'VARCHAR' AND regexp_full_match(json_extract_string(json_extract(env, '$."meta"'), '$."parent_id"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(json_extract(env, '$."meta"'), '$."parent_id"') AS BIGINT) END AS parent_id
FROM objects
