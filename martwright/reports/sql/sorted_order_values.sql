-- uses: completed_lines
SELECT store_id, quarter_start, list(value ORDER BY value) AS order_values
FROM (
    SELECT store_id, date_trunc('quarter', order_day)::DATE AS quarter_start, order_id,
           sum(coalesce(line_total, 0)) AS value
    FROM completed_lines
    GROUP BY ALL
)
GROUP BY ALL
