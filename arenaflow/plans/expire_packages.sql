-- The package store after a 60-day retention as of 2026-09-01: cutoff midnight 2026-07-03, NULL dates kept.
SELECT uid, job_id, package, load_date, table_name, package_number, packages_total, load_day
FROM stored_packages
WHERE load_date IS NULL OR load_date >= TIMESTAMP '2026-07-03 00:00:00'
