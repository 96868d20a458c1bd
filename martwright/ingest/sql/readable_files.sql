-- uses: feed_columns, split_lines
SELECT f.file_id, f.batch_id, f.source_file, h.fields AS header,
       NOT EXISTS (
           SELECT 1 FROM feed_columns c
           WHERE c.source_file = f.source_file AND c.required_no > 0 AND NOT list_contains(h.fields, c.name)
       ) AS has_required
FROM feed_files f
JOIN split_lines h ON h.file_id = f.file_id AND h.line_id IS NULL
WHERE f.source_file IN (SELECT source_file FROM feed_columns)
  AND NOT EXISTS (
      SELECT 1 FROM split_lines l
      WHERE l.file_id = f.file_id AND array_to_string(l.fields[len(h.fields) + 1:], '') <> ''
  )
