-- Job uids announced by job-stage envelopes that the registry lacks, numbered above the largest registered id.
WITH objects AS (
    SELECT CAST(line AS JSON) AS env FROM envelope_lines
    WHERE json_valid(line) AND CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT'
), announced AS (
    SELECT lower(trim(json_extract_string(env, '$."meta"."job_uid"'))) AS uid,
           CASE WHEN json_type(env, '$."start_time"') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(env, '$."start_time"'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(json_extract_string(env, '$."start_time"'), '%Y-%m-%d %H:%M:%S') END AS started
    FROM objects
    WHERE json_type(env, '$."stage"') = 'VARCHAR' AND json_extract_string(env, '$."stage"') = 'job'
      AND json_type(env, '$."meta"."job_uid"') = 'VARCHAR'
), fresh AS (
    SELECT uid, min(started) AS load_date FROM announced a
    WHERE NOT EXISTS (SELECT 1 FROM etl_jobs j WHERE lower(trim(j.uid)) = a.uid)
    GROUP BY uid
)
SELECT uid, (SELECT coalesce(max(id), 0) FROM etl_jobs) + row_number() OVER (ORDER BY uid) AS id, load_date FROM fresh
