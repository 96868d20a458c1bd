-- uses: csv_extract
-- One row per field of the files that can be validated. An unknown column has no name or kind.
SELECT cell.*, c.* EXCLUDE (source_file)
FROM (
    SELECT batch_id, source_file, record_no, unnest(header) AS header_name, unnest(field_values) AS text
    FROM csv_extract JOIN readable_files USING (batch_id, source_file)
    WHERE has_required
) cell
LEFT JOIN feed_columns c ON c.source_file = cell.source_file AND c.name = lower(cell.header_name)
