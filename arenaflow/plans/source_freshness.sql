-- Per source: latest successful fetch, latest stored package and the number of jobs that fetched it.
SELECT s.priority, s.table_name,
       (SELECT max(r.end_time) FROM api_responses r WHERE r.table_name = s.table_name AND r.ok) AS last_ok_fetch,
       (SELECT max(p.load_date) FROM stored_packages p WHERE p.table_name = s.table_name) AS last_stored,
       (SELECT count(DISTINCT lower(r.job_uid)) FROM api_responses r WHERE r.table_name = s.table_name) AS n_jobs_fetched
FROM api_sources s
