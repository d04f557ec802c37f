-- Each batch's 500-record package envelopes as one JSON array in package order; [] without records.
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
    SELECT w.job_key, w.table_name, w.url, w.parent_id, CAST(e.key AS BIGINT) AS position, e.value AS rec
    FROM winners w, json_each(w.body) e WHERE w.shape = 'ARRAY'
    UNION ALL
    SELECT job_key, table_name, url, parent_id, 0, CAST(body AS JSON) FROM winners WHERE shape = 'OBJECT'
), numbered AS (
    SELECT job_key, table_name,
           row_number() OVER (PARTITION BY job_key, table_name ORDER BY parent_id NULLS FIRST, url, position) - 1 AS ordinal,
           CASE WHEN table_name IN (SELECT table_name FROM api_sources WHERE contains(url, '<id>')) THEN CASE WHEN json_type(rec) = 'OBJECT' THEN CAST(map_from_entries(list_append(list_filter(map_entries(CAST(rec AS MAP(VARCHAR, JSON))), lambda e: e.key <> '<id>'), {'key': '<id>', 'value': CAST(coalesce(CAST(parent_id AS VARCHAR), 'null') AS JSON)})) AS JSON) ELSE rec END ELSE rec END AS rec
    FROM records
), totals AS (
    SELECT job_key, table_name, (count(*) + 499) // 500 AS packages_total FROM numbered GROUP BY job_key, table_name
), packages AS (
    SELECT n.job_key, n.table_name, n.ordinal // 500 AS package_number, CAST(list(n.rec ORDER BY n.ordinal) AS JSON) AS data
    FROM numbered n GROUP BY n.job_key, n.table_name, n.ordinal // 500
), envelopes AS (
    SELECT p.job_key, p.table_name, p.package_number,
           json_object('stage', 'package', 'data', p.data, 'logs', 'Data package created successfully',
                       'meta', json_object('table_name', p.table_name, 'package_number', p.package_number,
                                           'packages_total', t.packages_total)) AS envelope
    FROM packages p JOIN totals t ON t.job_key = p.job_key AND t.table_name = p.table_name
), batches AS (
    SELECT DISTINCT lower(trim(job_uid)) AS job_key, table_name FROM api_responses
)
SELECT b.job_key AS job_uid, b.table_name,
       coalesce(CAST(CAST((SELECT list(e.envelope ORDER BY e.package_number) FROM envelopes e
                           WHERE e.job_key = b.job_key AND e.table_name = b.table_name) AS JSON) AS VARCHAR), '[]') AS envelopes
FROM batches b
