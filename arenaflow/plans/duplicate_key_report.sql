-- Declared keys held by more than one stored record, with the number of distinct record values.
WITH packages AS (
    SELECT table_name, package FROM stored_packages WHERE CASE WHEN json_valid(package) THEN json_type(package) END = 'ARRAY'
), records AS (
    SELECT p.table_name, e.value AS rec FROM packages p, json_each(p.package) e
), key_fields AS (
    SELECT DISTINCT table_name_source AS table_name, source_field AS key_field FROM field_mappings WHERE target_field = unique_field
), keyed AS (
    SELECT r.table_name,
           CASE WHEN json_type(r.rec) <> 'OBJECT' THEN NULL
                WHEN json_type(r.rec, '$."' || k.key_field || '"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(r.rec, '$."' || k.key_field || '"') AS BIGINT)
                WHEN json_type(r.rec, '$."' || k.key_field || '"') = 'VARCHAR' AND regexp_full_match(json_extract_string(r.rec, '$."' || k.key_field || '"'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(r.rec, '$."' || k.key_field || '"') AS BIGINT) END AS key_value,
           CAST(r.rec AS VARCHAR) AS canonical
    FROM records r JOIN key_fields k ON k.table_name = r.table_name
)
SELECT table_name, key_value, count(*) AS n_records, count(DISTINCT canonical) AS n_variants
FROM keyed WHERE key_value IS NOT NULL GROUP BY table_name, key_value HAVING count(*) > 1
