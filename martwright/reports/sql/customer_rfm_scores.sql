-- uses: completed_lines
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_id, (max(max(order_day)) OVER () - max(order_day))::INT AS recency_days,
           count(DISTINCT order_id) AS order_count, sum(coalesce(line_total, 0)) AS revenue
    FROM completed_lines
    WHERE in_calendar
    GROUP BY customer_id
)
