-- uses: completed_lines, dim_date
SELECT fiscal_period, region, category, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS units, sum(coalesce(line_total, 0)) AS revenue, sum(coalesce(margin, 0)) AS gross_margin,
       gross_margin / nullif(sum(line_total) FILTER (margin IS NOT NULL), 0) AS margin_ratio
FROM completed_lines LEFT JOIN dim_date USING (date_key)
GROUP BY fiscal_period, region, category
