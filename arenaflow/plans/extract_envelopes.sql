-- The extract-stage envelope of every distinct fetched response, as columns.
WITH responses AS (
    SELECT DISTINCT job_uid, url, start_time, end_time, table_name, ok, body, attempts FROM api_responses
)
SELECT job_uid, url, start_time, 'extract' AS stage,
       strftime(start_time, '%Y-%m-%d %H:%M:%S') AS started,
       strftime(end_time, '%Y-%m-%d %H:%M:%S') AS ended,
       CASE WHEN ok AND body IS NOT NULL AND json_valid(body) THEN body END AS data,
       map_from_entries(list_transform(generate_series(1, len(attempts)), lambda i: {
           'k': 'Try: ' || CAST(i - 1 AS VARCHAR),
           'v': CASE WHEN attempts[i].status = 200 THEN 'Data was extracted successfully'
                     WHEN attempts[i].status IS NOT NULL THEN 'Status code of response is ' || CAST(attempts[i].status AS VARCHAR)
                     ELSE attempts[i].error END})) AS logs,
       table_name AS meta_table_name,
       CAST(500 AS BIGINT) AS meta_data_package_size,
       job_uid AS meta_job_uid
FROM responses
