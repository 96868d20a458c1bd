-- uses: stock_counts, dim_product, dim_store
WITH closing AS (
    SELECT date_trunc('month', snapshot_date)::DATE AS month_start, store_id, product_id,
           arg_max(quantity_on_hand, snapshot_date) AS units
    FROM stock_counts
    WHERE quantity_on_hand IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, region, category, count(*) AS positions, sum(units)::BIGINT AS units_on_hand,
       sum(coalesce(unit_cost::DECIMAL(24, 2) * units, 0)) AS stock_value,
       count(*) - count(unit_cost) AS uncosted_positions
FROM closing LEFT JOIN dim_store USING (store_id) LEFT JOIN dim_product USING (product_id)
GROUP BY ALL
