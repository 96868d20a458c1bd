SELECT model, column_name, id_value, count(*) AS occurrences
FROM (
    SELECT 'stg_customers', 'customer_id', customer_id FROM raw_customers
    UNION ALL SELECT 'stg_products', 'product_id', product_id FROM raw_products
    UNION ALL SELECT 'stg_stores', 'store_id', store_id FROM raw_stores
    UNION ALL SELECT 'stg_orders', 'order_id', order_id FROM raw_orders
    UNION ALL SELECT 'stg_order_items', 'order_item_id', order_item_id FROM raw_order_items
) AS ids(model, column_name, id_value)
GROUP BY ALL
HAVING count(id_value) > 1
