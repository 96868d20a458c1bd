-- uses: completed_lines
SELECT month_start, (3 - grouping(category) - grouping(subcategory) - grouping(brand))::INT AS depth,
       category, subcategory, brand, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units,
       sum(coalesce(discount_amount, 0)) AS discounts, sum(coalesce(line_total, 0)) AS revenue,
       sum(coalesce(margin, 0)) AS gross_margin
FROM completed_lines
GROUP BY month_start, ROLLUP (category, subcategory, brand)
