-- uses: load_outcomes
SELECT batch_id, source_file, status, 1::BIGINT AS log_rows, rows_loaded AS raw_rows,
       coalesce(v.rows_rejected, 0) AS quarantine_rows
FROM load_outcomes LEFT JOIN checked_records v USING (batch_id, source_file)
