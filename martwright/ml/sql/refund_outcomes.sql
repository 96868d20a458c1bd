-- uses: order_lines
SELECT DISTINCT order_id, order_status = 'REFUNDED' AS refunded
FROM order_lines
WHERE order_status IN ('COMPLETED', 'REFUNDED') AND order_day BETWEEN '2026-05-01' AND '2027-12-30'
