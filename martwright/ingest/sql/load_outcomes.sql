-- uses: checked_records, feed_type_errors
-- The run log without its free-text error message.
WITH unloadable AS (
    SELECT batch_id, source_file FROM feed_type_errors
    UNION
    SELECT batch_id, source_file FROM valid_cells WHERE name IS NULL
), sizes AS (
    SELECT batch_id, source_file, count(*) AS records FROM csv_extract GROUP BY ALL
), expected AS (
    SELECT batch_id, unnest((SELECT list(DISTINCT source_file) FROM feed_columns)) AS source_file
    FROM (SELECT DISTINCT batch_id FROM feed_files)
)
SELECT batch_id, source_file, target_table,
       CASE WHEN has_required IS NOT TRUE OR unloadable.batch_id IS NOT NULL THEN 'FAILED'
            WHEN v.rows_rejected > 0 THEN 'PARTIAL' ELSE 'SUCCESS' END AS status,
       coalesce(records, 0) AS rows_read,
       if(status = 'FAILED', 0, coalesce(rows_valid, 0)) AS rows_loaded,
       coalesce(if(has_required, v.rows_rejected, records), 0) AS rows_rejected
FROM expected
JOIN (SELECT DISTINCT source_file, target_table FROM feed_columns) USING (source_file)
LEFT JOIN readable_files USING (batch_id, source_file)
LEFT JOIN sizes USING (batch_id, source_file)
LEFT JOIN checked_records v USING (batch_id, source_file)
LEFT JOIN unloadable USING (batch_id, source_file)
