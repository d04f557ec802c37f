-- Captured stage output lines by class: empty, not JSON, not an object, or the envelope's stage.
WITH classed AS (
    SELECT seq, line,
           CASE WHEN regexp_full_match(line, '\s*') THEN 'empty'
                WHEN NOT json_valid(line) THEN 'not_json'
                WHEN json_type(line) <> 'OBJECT' THEN 'not_object'
                WHEN json_type(line, '$.stage') = 'VARCHAR'
                     AND json_extract_string(line, '$.stage') IN ('job', 'extract', 'package')
                    THEN json_extract_string(line, '$.stage')
                ELSE 'other_stage' END AS class
    FROM envelope_lines
)
SELECT class, count(*) AS n_lines, count(DISTINCT line) AS n_distinct, min(seq) AS first_seq, max(seq) AS last_seq
FROM classed GROUP BY class
