-- uses: completed_lines
SELECT category, subcategory, count(*) AS line_count, avg(depth) AS mean_depth,
       if(count(DISTINCT depth) > 1, regr_slope(quantity, depth), NULL) AS slope,
       if(count(DISTINCT depth) > 1, regr_intercept(quantity, depth), NULL) AS intercept
FROM (
    SELECT *, (discount_amount * 100)::HUGEINT / ((unit_price * 100)::HUGEINT * quantity::HUGEINT) AS depth
    FROM completed_lines
    WHERE quantity > 0 AND unit_price > 0 AND discount_amount IS NOT NULL
)
GROUP BY ALL
