-- uses: loaded_records
SELECT field['snapshot_date']::DATE AS snapshot_date,
       field['store_id'] AS store_id,
       field['product_id'] AS product_id,
       field['quantity_on_hand']::DECIMAL(10, 0) AS quantity_on_hand,
       field['quantity_reserved']::DECIMAL(10, 0) AS quantity_reserved,
       field['reorder_point']::DECIMAL(10, 0) AS reorder_point,
       field['updated_at']::TIMESTAMP AS updated_at,
       _ingested_at, _source_file, _batch_id
FROM loaded_records
WHERE _source_file = 'inventory_snapshots.csv'
