-- uses: ingest_restart
SELECT batch_id, source_file, o.status, rows_read, raw_rows, quarantine_rows
FROM load_outcomes o
JOIN ingest_restart USING (batch_id, source_file)
SEMI JOIN feed_files USING (batch_id, source_file)
