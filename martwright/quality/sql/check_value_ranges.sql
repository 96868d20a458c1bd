-- uses: int_order_items_enriched
SELECT 'stg_products' AS model, 'unit_price' AS column_name, product_id AS row_id, unit_price::DOUBLE AS bad_value
FROM raw_products WHERE unit_price <= 0
UNION ALL
SELECT 'stg_order_items', 'quantity', order_item_id, quantity FROM raw_order_items WHERE quantity <= 0
UNION ALL
SELECT 'fct_sales', 'quantity', order_item_id, quantity
FROM int_order_items_enriched WHERE quantity NOT BETWEEN 1 AND 100
UNION ALL
SELECT 'fct_sales', 'line_total', order_item_id, line_total
FROM int_order_items_enriched WHERE line_total NOT BETWEEN 0 AND 100000
UNION ALL
SELECT 'fct_sales', 'gross_margin_pct', order_item_id, gross_margin_pct
FROM int_order_items_enriched WHERE gross_margin_pct NOT BETWEEN 0 AND 1
