-- uses: ingest_quarantine
SELECT * FROM record_cells ANTI JOIN ingest_quarantine USING (batch_id, source_file, record_no)
