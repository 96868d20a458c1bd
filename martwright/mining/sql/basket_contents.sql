-- uses: order_lines
SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_status = 'COMPLETED' AND quantity > 0
