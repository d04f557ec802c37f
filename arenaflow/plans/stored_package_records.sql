-- Records of stored packages that are JSON arrays, ranked per source in load order.
WITH packages AS (
    SELECT * FROM stored_packages WHERE CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), records AS (
    SELECT p.uid, CAST(e.key AS BIGINT) AS position, p.table_name, p.job_id, p.load_date, p.package_number,
           CAST(e.value AS VARCHAR) AS record
    FROM packages p, json_each(p.package) e
)
SELECT *, row_number() OVER (PARTITION BY table_name
                             ORDER BY load_date NULLS FIRST, job_id NULLS FIRST, package_number, uid, position) AS load_rank
FROM records
