-- Per stored batch: latest fetch end, first stored package and the lag in seconds between them.
WITH stored AS (
    SELECT job_id, table_name, count(*) AS n_packages, min(load_date) AS first_load
    FROM stored_packages WHERE job_id IS NOT NULL GROUP BY job_id, table_name
), ids AS (
    SELECT lower(trim(uid)) AS job_key, min(id) AS job_id FROM etl_jobs GROUP BY 1
), fetched AS (
    SELECT i.job_id, r.table_name, max(r.end_time) AS last_fetch_end
    FROM api_responses r JOIN ids i ON i.job_key = lower(trim(r.job_uid))
    GROUP BY i.job_id, r.table_name
)
SELECT s.job_id, s.table_name, s.n_packages, f.last_fetch_end, s.first_load,
       (epoch_us(s.first_load) - epoch_us(f.last_fetch_end)) / 1e6 AS lag_seconds
FROM stored s LEFT JOIN fetched f ON f.job_id = s.job_id AND f.table_name = s.table_name
