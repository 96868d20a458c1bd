-- uses: load_outcomes
-- The dry run of every waiting file of a feed, without its free-text message.
SELECT batch_id, source_file, rows_read, rows_read - rows_rejected AS rows_valid, rows_rejected, status
FROM load_outcomes SEMI JOIN feed_files USING (batch_id, source_file)
