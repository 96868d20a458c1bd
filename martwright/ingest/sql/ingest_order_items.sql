-- uses: loaded_records
SELECT field['order_item_id'] AS order_item_id,
       field['order_id'] AS order_id,
       field['product_id'] AS product_id,
       field['quantity']::DECIMAL(10, 0) AS quantity,
       field['unit_price']::DECIMAL(12, 2) AS unit_price,
       field['discount_amount']::DECIMAL(12, 2) AS discount_amount,
       field['line_total']::DECIMAL(12, 2) AS line_total,
       field['updated_at']::TIMESTAMP AS updated_at,
       _ingested_at, _source_file, _batch_id
FROM loaded_records
WHERE _source_file = 'order_items.csv'
