-- uses: completed_lines
SELECT month_start, store_id,
       row_number() OVER (PARTITION BY month_start, store_id ORDER BY revenue DESC, product_id)::INT AS sales_rank,
       product_id, product_name, units, revenue
FROM (
    SELECT month_start, store_id, product_id, product_name,
           sum(quantity)::BIGINT AS units, sum(coalesce(line_total, 0)) AS revenue
    FROM completed_lines
    WHERE store_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY sales_rank <= 10
