SELECT model, column_name, missing_id, count(*) AS child_rows
FROM (
    SELECT 'stg_orders', 'customer_id', customer_id FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'stg_order_items', 'order_id', order_id FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'stg_order_items', 'product_id', product_id FROM raw_order_items ANTI JOIN raw_products USING (product_id)
    UNION ALL
    SELECT 'stg_inventory_snapshots', 'product_id', product_id
    FROM raw_inventory_snapshots ANTI JOIN raw_products USING (product_id)
    UNION ALL
    SELECT 'stg_inventory_snapshots', 'store_id', store_id
    FROM raw_inventory_snapshots ANTI JOIN raw_stores USING (store_id)
) AS orphans(model, column_name, missing_id)
GROUP BY ALL
