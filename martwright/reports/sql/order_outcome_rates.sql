-- uses: newest_orders, dim_store
SELECT month_start, store_type, payment_method, count(*) AS order_count,
       count(*) FILTER (order_status = 'COMPLETED') AS completed, count(*) FILTER (order_status = 'CANCELLED') AS cancelled,
       count(*) FILTER (order_status = 'REFUNDED') AS refunded, count(*) FILTER (order_status = 'PENDING') AS pending,
       order_count - completed - cancelled - refunded - pending AS other_status,
       cancelled / order_count AS cancel_rate, refunded / nullif(completed + refunded, 0) AS refund_rate
FROM newest_orders LEFT JOIN dim_store USING (store_id)
GROUP BY month_start, store_type, payment_method
