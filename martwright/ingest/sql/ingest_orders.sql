-- uses: loaded_records
SELECT field['order_id'] AS order_id,
       field['customer_id'] AS customer_id,
       field['store_id'] AS store_id,
       field['order_date']::TIMESTAMP AS order_date,
       field['order_status'] AS order_status,
       field['payment_method'] AS payment_method,
       field['currency'] AS currency,
       field['updated_at']::TIMESTAMP AS updated_at,
       _ingested_at, _source_file, _batch_id
FROM loaded_records
WHERE _source_file = 'orders.csv'
