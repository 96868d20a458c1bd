-- uses: dim_date, newest_orders
SELECT dim_date.*, count(order_id) AS order_count FROM dim_date LEFT JOIN newest_orders USING (date_key) GROUP BY ALL
