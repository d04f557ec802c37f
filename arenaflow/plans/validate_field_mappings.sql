-- Per mapped source: field count, its single declared key, whether the key is mapped, known source and target table.
WITH per AS (
    SELECT table_name_source,
           count(*) AS n_fields,
           count(DISTINCT unique_field) AS n_unique_values,
           min(unique_field) AS some_unique,
           count(DISTINCT table_name_dwh) AS n_dwh,
           min(table_name_dwh) AS some_dwh,
           list_sort(list_distinct(list(transformation) FILTER (WHERE transformation IS NOT NULL))) AS transformations
    FROM field_mappings GROUP BY table_name_source
)
SELECT p.table_name_source, p.n_fields,
       CASE WHEN p.n_unique_values = 1 THEN p.some_unique END AS unique_field,
       p.n_unique_values,
       EXISTS (SELECT 1 FROM field_mappings a JOIN field_mappings b
               ON a.table_name_source = b.table_name_source AND a.target_field = b.unique_field
               WHERE a.table_name_source = p.table_name_source) AS key_mapped,
       EXISTS (SELECT 1 FROM api_sources s WHERE s.table_name = p.table_name_source) AS known_source,
       CASE WHEN p.n_dwh = 1 THEN p.some_dwh END AS table_name_dwh,
       coalesce(p.transformations, CAST([] AS VARCHAR[])) AS transformations
FROM per p
