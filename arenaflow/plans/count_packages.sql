-- Records and 500-record packages per batch (job uid ignoring case, source); only the latest ok response per url counts.
WITH ranked AS (
    SELECT lower(trim(job_uid)) AS job_key, table_name, url, body,
           row_number() OVER (PARTITION BY lower(trim(job_uid)), table_name, url
                              ORDER BY end_time DESC, body DESC NULLS LAST) AS rk
    FROM api_responses WHERE ok
), winners AS (
    SELECT job_key, table_name, url, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS shape, body
    FROM ranked WHERE rk = 1
), counted AS (
    SELECT job_key, table_name,
           sum(CASE WHEN shape = 'ARRAY' THEN json_array_length(body) WHEN shape = 'OBJECT' THEN 1 ELSE 0 END) AS n
    FROM winners GROUP BY job_key, table_name
), batches AS (
    SELECT DISTINCT lower(trim(job_uid)) AS job_key, table_name FROM api_responses
)
SELECT b.job_key AS job_uid, b.table_name,
       CAST(coalesce(c.n, 0) AS BIGINT) AS data_length,
       CAST((coalesce(c.n, 0) + 499) // 500 AS BIGINT) AS packages_total
FROM batches b LEFT JOIN counted c ON c.job_key = b.job_key AND c.table_name = b.table_name
