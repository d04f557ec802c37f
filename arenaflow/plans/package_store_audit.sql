-- Per stored batch (job_id, table_name): missing and repeated package numbers, and whether the batch is consistent.
WITH per AS (
    SELECT job_id, table_name, count(*) AS n_rows, max(packages_total) AS packages_total,
           count(DISTINCT packages_total) AS n_totals, min(package_number) AS lo, max(package_number) AS hi
    FROM stored_packages GROUP BY job_id, table_name
), held AS (
    SELECT job_id, table_name, package_number, count(*) AS n FROM stored_packages GROUP BY job_id, table_name, package_number
), expected AS (
    SELECT job_id, table_name, unnest(range(0, packages_total)) AS package_number FROM per
), missing AS (
    SELECT e.job_id, e.table_name, list(e.package_number ORDER BY e.package_number) AS missing
    FROM expected e
    WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.job_id IS NOT DISTINCT FROM e.job_id
                      AND h.table_name = e.table_name AND h.package_number = e.package_number)
    GROUP BY e.job_id, e.table_name
), repeated AS (
    SELECT job_id, table_name, list(package_number ORDER BY package_number) AS repeated
    FROM held WHERE n > 1 GROUP BY job_id, table_name
)
SELECT p.job_id, p.table_name, p.n_rows, p.packages_total,
       coalesce(m.missing, CAST([] AS BIGINT[])) AS missing,
       coalesce(r.repeated, CAST([] AS BIGINT[])) AS repeated,
       p.n_totals = 1 AND p.lo >= 0 AND p.hi <= p.packages_total - 1 AS consistent
FROM per p
LEFT JOIN missing m ON m.job_id IS NOT DISTINCT FROM p.job_id AND m.table_name = p.table_name
LEFT JOIN repeated r ON r.job_id IS NOT DISTINCT FROM p.job_id AND r.table_name = p.table_name
