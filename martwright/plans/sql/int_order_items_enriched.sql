-- uses: order_lines, dim_product
SELECT order_item_id, order_id, product_id, customer_id, store_id, order_date, order_status, payment_method,
       quantity, l.unit_price, discount_amount, line_total, unit_cost,
       (line_total - unit_cost::DECIMAL(24, 2) * quantity)::DECIMAL(24, 2) AS gross_margin_amount,
       gross_margin_amount::DOUBLE / nullif(line_total, 0)::DOUBLE AS gross_margin_pct
FROM order_lines l LEFT JOIN dim_product USING (product_id)
