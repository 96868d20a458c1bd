-- uses: completed_lines
SELECT grouping(month_start, region, category)::INT AS rolled_up, month_start, region, category,
       count(*) AS line_count, count(DISTINCT customer_id) AS buyers
FROM completed_lines
GROUP BY CUBE (month_start, region, category)
HAVING line_count > 0
