SELECT * EXCLUDE (_ingested_at, _source_file, _batch_id) FROM raw_inventory_snapshots
