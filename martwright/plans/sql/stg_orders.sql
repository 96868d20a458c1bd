SELECT * EXCLUDE (_ingested_at, _source_file, _batch_id)
       REPLACE (upper(order_status) AS order_status, upper(payment_method) AS payment_method, upper(currency) AS currency)
FROM raw_orders
