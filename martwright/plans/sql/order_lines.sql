-- uses: newest_orders
SELECT * EXCLUDE (updated_at, _ingested_at, _source_file, _batch_id)
FROM (
    SELECT * FROM raw_order_items
    QUALIFY row_number() OVER (
        PARTITION BY order_item_id ORDER BY updated_at DESC NULLS LAST, _ingested_at DESC, _batch_id DESC
    ) = 1
)
JOIN newest_orders USING (order_id)
