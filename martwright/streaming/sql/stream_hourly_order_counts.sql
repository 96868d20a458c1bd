SELECT store_id, date_trunc('hour', order_date) AS window_start, count(DISTINCT order_id) AS order_count,
       count(*) AS delivered_rows
FROM raw_orders
GROUP BY ALL
