SELECT md5(store_id) AS store_key,
       * EXCLUDE (updated_at, _ingested_at, _source_file, _batch_id)
         REPLACE (trim(store_name, ' ') AS store_name, upper(store_type) AS store_type)
FROM raw_stores
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY updated_at DESC NULLS LAST, _ingested_at DESC, _batch_id DESC) = 1
