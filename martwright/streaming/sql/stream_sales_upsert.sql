-- uses: order_lines
SELECT order_item_id, order_id, product_id, customer_id, store_id, date_key, order_status, quantity, line_total
FROM order_lines
