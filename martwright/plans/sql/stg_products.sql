SELECT * EXCLUDE (_ingested_at, _source_file, _batch_id)
       REPLACE (trim(product_name, ' ') AS product_name, upper(is_active) = 'TRUE' AS is_active)
FROM raw_products
