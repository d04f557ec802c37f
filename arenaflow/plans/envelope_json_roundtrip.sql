-- Every captured line that parses as a JSON object, as written out and read back (equal as parsed JSON).
SELECT seq, line AS envelope FROM envelope_lines
WHERE json_valid(line) AND CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT'
