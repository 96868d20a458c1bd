-- uses: order_lines
SELECT store_id, order_day, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
       sum(coalesce(line_total, 0)) AS revenue
FROM order_lines
WHERE order_status = 'COMPLETED'
GROUP BY ALL
