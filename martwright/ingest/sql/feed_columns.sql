-- Every column of every feed. `required_no` orders the required ones; the first of them is the key,
-- except for stock counts. `size` is the longest text, or the decimal places of a number.
SELECT feed || '.csv' AS source_file, 'RAW.' || upper(feed) AS target_table, name, kind, size, required_no,
       required_no = 1 AND feed <> 'inventory_snapshots' AS is_key
FROM (VALUES
    ('customers', 'customer_id', 'text', 20, 1),
    ('customers', 'first_name', 'text', 100, NULL),
    ('customers', 'last_name', 'text', 100, NULL),
    ('customers', 'email', 'text', 255, 2),
    ('customers', 'phone', 'text', 50, NULL),
    ('customers', 'address_line1', 'text', 255, NULL),
    ('customers', 'city', 'text', 100, NULL),
    ('customers', 'state', 'text', 50, NULL),
    ('customers', 'postal_code', 'text', 20, NULL),
    ('customers', 'country', 'text', 50, NULL),
    ('customers', 'loyalty_tier', 'text', 20, NULL),
    ('customers', 'signup_date', 'date', NULL, 3),
    ('customers', 'updated_at', 'time', NULL, NULL),
    ('products', 'product_id', 'text', 20, 1),
    ('products', 'sku', 'text', 50, 2),
    ('products', 'product_name', 'text', 255, NULL),
    ('products', 'category', 'text', 100, NULL),
    ('products', 'subcategory', 'text', 100, NULL),
    ('products', 'brand', 'text', 100, NULL),
    ('products', 'unit_cost', 'number', 2, NULL),
    ('products', 'unit_price', 'number', 2, 3),
    ('products', 'is_active', 'text', 10, NULL),
    ('products', 'created_at', 'time', NULL, NULL),
    ('products', 'updated_at', 'time', NULL, NULL),
    ('stores', 'store_id', 'text', 20, 1),
    ('stores', 'store_name', 'text', 255, 2),
    ('stores', 'store_type', 'text', 20, NULL),
    ('stores', 'region', 'text', 50, NULL),
    ('stores', 'city', 'text', 100, NULL),
    ('stores', 'state', 'text', 50, NULL),
    ('stores', 'country', 'text', 50, NULL),
    ('stores', 'open_date', 'date', NULL, NULL),
    ('stores', 'updated_at', 'time', NULL, NULL),
    ('orders', 'order_id', 'text', 20, 1),
    ('orders', 'customer_id', 'text', 20, 2),
    ('orders', 'store_id', 'text', 20, NULL),
    ('orders', 'order_date', 'time', NULL, 3),
    ('orders', 'order_status', 'text', 20, NULL),
    ('orders', 'payment_method', 'text', 30, NULL),
    ('orders', 'currency', 'text', 10, NULL),
    ('orders', 'updated_at', 'time', NULL, NULL),
    ('order_items', 'order_item_id', 'text', 20, 1),
    ('order_items', 'order_id', 'text', 20, 2),
    ('order_items', 'product_id', 'text', 20, 3),
    ('order_items', 'quantity', 'number', 0, 4),
    ('order_items', 'unit_price', 'number', 2, NULL),
    ('order_items', 'discount_amount', 'number', 2, NULL),
    ('order_items', 'line_total', 'number', 2, NULL),
    ('order_items', 'updated_at', 'time', NULL, NULL),
    ('inventory_snapshots', 'snapshot_date', 'date', NULL, 1),
    ('inventory_snapshots', 'store_id', 'text', 20, 2),
    ('inventory_snapshots', 'product_id', 'text', 20, 3),
    ('inventory_snapshots', 'quantity_on_hand', 'number', 0, NULL),
    ('inventory_snapshots', 'quantity_reserved', 'number', 0, NULL),
    ('inventory_snapshots', 'reorder_point', 'number', 0, NULL),
    ('inventory_snapshots', 'updated_at', 'time', NULL, NULL)
) AS declared(feed, name, kind, size, required_no)
