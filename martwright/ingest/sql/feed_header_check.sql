-- uses: feed_columns, split_lines
WITH feeds AS (
    SELECT source_file, list(name) AS known, list(name) FILTER (required_no > 0) AS required,
           list(name) FILTER (required_no IS NULL) AS optional
    FROM feed_columns
    GROUP BY ALL
), findings AS (
    SELECT file_id,
           list_sort([name FOR name IN required IF NOT list_contains(fields, name)]) AS missing_required,
           list_sort([name FOR name IN optional IF NOT list_contains([lower(f) FOR f IN fields], name)]) AS missing_optional,
           list_sort([field FOR field IN fields IF NOT list_contains(known, lower(field))]) AS unknown_columns
    FROM feed_files JOIN feeds USING (source_file) JOIN split_lines USING (file_id)
    WHERE line_id IS NULL
)
SELECT batch_id, source_file,
       CASE WHEN source_file NOT IN (SELECT source_file FROM feeds) THEN 'NO_CONTRACT'
            WHEN f.file_id IS NULL THEN 'EMPTY'
            WHEN len(f.missing_required) > 0 THEN 'MISSING_REQUIRED'
            WHEN len(f.unknown_columns) > 0 THEN 'UNKNOWN_COLUMN'
            ELSE 'OK' END AS verdict,
       coalesce(f.missing_required, []) AS missing_required,
       coalesce(f.missing_optional, []) AS missing_optional,
       coalesce(f.unknown_columns, []) AS unknown_columns,
       (SELECT count(*) FROM feed_lines WHERE feed_lines.file_id = feed_files.file_id) AS line_count
FROM feed_files LEFT JOIN findings f USING (file_id)
