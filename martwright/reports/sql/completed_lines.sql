-- uses: order_lines, dim_product, dim_store
SELECT l.*, category, subcategory, brand, product_name, region, store_key IS NOT NULL AS store_is_known,
       line_total - unit_cost::DECIMAL(24, 2) * quantity AS margin,
       order_day BETWEEN '2024-01-01' AND '2027-12-30' AS in_calendar
FROM order_lines l LEFT JOIN dim_product USING (product_id) LEFT JOIN dim_store USING (store_id)
WHERE order_status = 'COMPLETED'
