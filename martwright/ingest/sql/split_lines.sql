-- The fields of every line that is not blank. A header has no line_id.
SELECT file_id, line_id, [
    CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
    FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
] AS fields
FROM (
    SELECT file_id, line_id, line_text FROM feed_lines
    UNION ALL
    SELECT file_id, NULL, regexp_replace(header_line, '^\x{FEFF}', '') FROM feed_files
)
WHERE trim(line_text, ' ' || chr(9)) <> ''
