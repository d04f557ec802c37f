-- Stored packages whose job id is missing or names no registered job.
SELECT uid, table_name, load_date, package_number,
       CASE WHEN job_id IS NULL THEN 'no_job_id' ELSE 'unknown_job' END AS reason
FROM stored_packages p
WHERE job_id IS NULL OR NOT EXISTS (SELECT 1 FROM etl_jobs j WHERE j.id = p.job_id)
