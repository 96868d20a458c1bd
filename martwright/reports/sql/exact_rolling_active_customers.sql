-- uses: newest_orders
SELECT days.*, count(DISTINCT customer_id) AS active_28d
FROM (SELECT store_id, order_day, count(*) AS order_count FROM newest_orders GROUP BY ALL) days
JOIN newest_orders o ON o.store_id IS NOT DISTINCT FROM days.store_id
                    AND o.order_day BETWEEN days.order_day - 27 AND days.order_day
GROUP BY ALL
