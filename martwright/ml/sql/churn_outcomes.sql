-- uses: newest_orders
SELECT customer_id, NOT bool_or(order_day BETWEEN '2026-05-01' AND '2026-07-29') AS churned
FROM newest_orders
WHERE order_day >= '2024-01-01'
GROUP BY customer_id
HAVING min(order_day) < '2026-05-01'
