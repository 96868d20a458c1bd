-- uses: ingest_quarantine
SELECT batch_id, source_file, count(*) AS rows_read,
       count(*) - count(validation_error) AS rows_valid, count(validation_error) AS rows_rejected
FROM csv_extract
JOIN readable_files USING (batch_id, source_file)
LEFT JOIN ingest_quarantine USING (batch_id, source_file, record_no)
WHERE has_required
GROUP BY ALL
