-- uses: loaded_records
SELECT field['store_id'] AS store_id,
       field['store_name'] AS store_name,
       field['store_type'] AS store_type,
       field['region'] AS region,
       field['city'] AS city,
       field['state'] AS state,
       field['country'] AS country,
       field['open_date']::DATE AS open_date,
       field['updated_at']::TIMESTAMP AS updated_at,
       _ingested_at, _source_file, _batch_id
FROM loaded_records
WHERE _source_file = 'stores.csv'
