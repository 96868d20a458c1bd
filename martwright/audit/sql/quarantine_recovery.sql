WITH deliveries(file, id, _batch_id, _ingested_at) AS (
    SELECT 'customers.csv', customer_id, _batch_id, _ingested_at FROM raw_customers
    UNION ALL SELECT 'products.csv', product_id, _batch_id, _ingested_at FROM raw_products
    UNION ALL SELECT 'stores.csv', store_id, _batch_id, _ingested_at FROM raw_stores
    UNION ALL SELECT 'orders.csv', order_id, _batch_id, _ingested_at FROM raw_orders
    UNION ALL SELECT 'order_items.csv', order_item_id, _batch_id, _ingested_at FROM raw_order_items
), rejects AS (
    SELECT *, try(raw_record ->> replace(source_file, 's.csv', '_id')) AS record_key
    FROM rejected_records
    WHERE source_file IN ('customers.csv', 'products.csv', 'stores.csv', 'orders.csv', 'order_items.csv')
), searched AS (
    SELECT *,
           (SELECT min(_ingested_at) FROM deliveries
            WHERE file = source_file AND id = record_key AND _ingested_at > rejected_at) AS later,
           (SELECT list(_batch_id) FROM deliveries WHERE file = source_file AND id = record_key) AS batches
    FROM rejects
)
SELECT rejected_id, source_file, record_key,
       CASE WHEN record_key IS NULL OR regexp_full_match(record_key, '[\pZ\x09-\x0d\x1c-\x1f\x85]*') THEN 'NO_KEY'
            WHEN list_contains(batches, batch_id) THEN 'SAME_BATCH'
            WHEN later IS NOT NULL THEN 'LOADED_LATER'
            WHEN batches IS NOT NULL THEN 'LOADED_EARLIER'
            ELSE 'MISSING' END AS outcome,
       if(outcome = 'LOADED_LATER', later, NULL) AS recovered_at
FROM searched
