-- uses: completed_lines
WITH ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(revenue) OVER best_first AS running,
           sum(greatest(revenue, 0)) OVER () AS total
    FROM (SELECT product_id, sum(coalesce(line_total, 0)) AS revenue FROM completed_lines GROUP BY ALL)
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, sales_rank, if(revenue > 0, running / total, NULL) AS cumulative_share,
       CASE WHEN revenue > 0 AND (running - revenue) * 5 < total * 4 THEN 'A'
            WHEN revenue > 0 AND (running - revenue) * 20 < total * 19 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
