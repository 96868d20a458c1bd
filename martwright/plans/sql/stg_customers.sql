-- uses: clean_customers
SELECT * EXCLUDE (_ingested_at, _source_file, _batch_id) FROM clean_customers
