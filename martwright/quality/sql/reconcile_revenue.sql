-- uses: order_lines
SELECT *
FROM (
    SELECT (SELECT sum(line_total) FROM raw_order_items) AS raw_revenue,
           (SELECT sum(line_total) FROM order_lines) AS fact_revenue
)
WHERE abs(raw_revenue - fact_revenue) > 0.01
