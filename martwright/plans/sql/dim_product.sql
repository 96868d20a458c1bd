SELECT md5(product_id) AS product_key,
       * EXCLUDE (created_at, updated_at, _ingested_at, _source_file, _batch_id)
         REPLACE (trim(product_name, ' ') AS product_name, upper(is_active) = 'TRUE' AS is_active)
FROM raw_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, _ingested_at DESC, _batch_id DESC) = 1
