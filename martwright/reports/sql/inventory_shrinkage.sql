-- uses: stock_counts, completed_lines, dim_product
WITH sold AS (
    SELECT store_id, product_id, order_day AS snapshot_date, sum(quantity) AS units FROM completed_lines GROUP BY ALL
), days AS (
    SELECT store_id, product_id, snapshot_date, coalesce(units, 0) AS sales, previous - sales - quantity_on_hand AS gap
    FROM stock_counts
    JOIN (SELECT store_id, product_id, snapshot_date + 1 AS snapshot_date, quantity_on_hand AS previous FROM stock_counts)
        USING (store_id, product_id, snapshot_date)
    LEFT JOIN sold USING (store_id, product_id, snapshot_date)
    WHERE gap IS NOT NULL
), months AS (
    SELECT date_trunc('month', snapshot_date)::DATE AS month_start, store_id, product_id,
           count(*)::INTEGER AS days_compared, sum(sales)::BIGINT AS units_sold,
           sum(greatest(gap, 0))::BIGINT AS units_lost, sum(greatest(-gap, 0))::BIGINT AS units_received
    FROM days
    GROUP BY ALL
)
SELECT months.*, unit_cost::DECIMAL(38, 2) * units_lost AS loss_value
FROM months LEFT JOIN dim_product USING (product_id)
