-- Package number and slot (size 7) of every record; records numbered per batch by parent id (NULL first), url, position.
WITH ranked AS (
    SELECT lower(trim(job_uid)) AS job_key, table_name, url, parent_id, body,
           row_number() OVER (PARTITION BY lower(trim(job_uid)), table_name, url
                              ORDER BY end_time DESC, body DESC NULLS LAST) AS rk
    FROM api_responses WHERE ok
), winners AS (
    SELECT job_key, table_name, url, parent_id, body,
           CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS shape
    FROM ranked WHERE rk = 1
), records AS (
    SELECT job_key, table_name, url, parent_id, unnest(range(0, CAST(json_array_length(body) AS BIGINT))) AS position
    FROM winners WHERE shape = 'ARRAY'
    UNION ALL
    SELECT job_key, table_name, url, parent_id, 0 AS position FROM winners WHERE shape = 'OBJECT'
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY job_key, table_name ORDER BY parent_id NULLS FIRST, url, position) - 1 AS ordinal
    FROM records
)
SELECT job_key AS job_uid, table_name, ordinal, url, position, ordinal // 7 AS package_number, ordinal % 7 AS slot
FROM numbered
