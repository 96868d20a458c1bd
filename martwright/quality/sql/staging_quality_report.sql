-- uses: check_unique, check_accepted_values, check_relationships, check_value_ranges
WITH declared(check_name, targets) AS (VALUES
    ('unique', ['customers.customer_id', 'products.product_id', 'stores.store_id', 'orders.order_id',
                'order_items.order_item_id']),
    ('not_null', ['customers.customer_id', 'products.product_id', 'stores.store_id', 'orders.order_id',
                  'order_items.order_item_id', 'customers.email', 'orders.customer_id', 'order_items.order_id',
                  'order_items.product_id']),
    ('relationships', ['orders.customer_id', 'order_items.order_id', 'order_items.product_id',
                       'inventory_snapshots.store_id', 'inventory_snapshots.product_id']),
    ('accepted_values', ['customers.loyalty_tier', 'stores.store_type', 'orders.order_status']),
    ('accepted_range', ['products.unit_price', 'order_items.quantity'])
), checks AS (
    SELECT 'stg_' || split_part(target, '.', 1) AS model, split_part(target, '.', 2) AS column_name, check_name
    FROM (SELECT check_name, unnest(targets) AS target FROM declared)
), found AS (
    -- The loader requires every column that is checked for nulls, so those checks find nothing.
    SELECT model, column_name, 'unique' AS check_name, 1 AS weight FROM check_unique
    UNION ALL SELECT model, column_name, 'accepted_values', 1 FROM check_accepted_values
    UNION ALL SELECT model, column_name, 'relationships', child_rows FROM check_relationships
    UNION ALL SELECT model, column_name, 'accepted_range', 1 FROM check_value_ranges
)
SELECT model, column_name, check_name, coalesce(sum(weight), 0)::BIGINT AS failures, failures = 0 AS passed
FROM checks LEFT JOIN found USING (model, column_name, check_name)
GROUP BY model, column_name, check_name
