-- uses: record_cells
WITH messages AS (
    SELECT batch_id, source_file, record_no, target_table, required_no AS place, name || ' is null/blank; ' AS message
    FROM record_cells
    WHERE required_no > 0 AND (text IS NULL OR regexp_full_match(text, '[\pZ\x09-\x0d\x1c-\x1f\x85]*'))
    UNION ALL
    SELECT batch_id, source_file, record_no, target_table, 99, 'duplicate ' || name || ' within file; '
    FROM record_cells
    WHERE is_key
    QUALIFY row_number() OVER (PARTITION BY batch_id, source_file, text ORDER BY record_no) > 1
)
SELECT batch_id, source_file, record_no, target_table,
       to_json(map(header, field_values))::VARCHAR AS raw_record,
       string_agg(message, '' ORDER BY place) AS validation_error
FROM messages
JOIN csv_extract USING (batch_id, source_file, record_no)
JOIN readable_files USING (batch_id, source_file)
GROUP BY ALL
