SELECT * EXCLUDE (_ingested_at, _source_file, _batch_id)
       REPLACE (trim(store_name, ' ') AS store_name, upper(store_type) AS store_type)
FROM raw_stores
