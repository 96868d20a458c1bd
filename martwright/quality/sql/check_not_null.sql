-- uses: fct_sales
-- The other checked keys derive from required values and so are never null.
SELECT order_item_id, 'customer_key' AS column_name, order_id, date_key FROM fct_sales WHERE customer_key IS NULL
UNION ALL SELECT order_item_id, 'product_key', order_id, date_key FROM fct_sales WHERE product_key IS NULL
UNION ALL SELECT order_item_id, 'store_key', order_id, date_key FROM fct_sales WHERE store_key IS NULL
