-- uses: order_lines
SELECT *
FROM (SELECT (SELECT count(*) FROM raw_order_items) AS raw_rows, (SELECT count(*) FROM order_lines) AS fact_rows)
WHERE raw_rows <> fact_rows
