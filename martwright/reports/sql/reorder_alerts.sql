-- uses: latest_counts, dim_product
WITH last_runs AS (
    SELECT store_id, product_id, snapshot_date AS flagged_on
    FROM stock_counts
    QUALIFY bool_and(is_below_reorder_point IS TRUE) OVER (PARTITION BY store_id, product_id ORDER BY snapshot_date DESC)
)
SELECT store_id, product_id, snapshot_date, quantity_available::BIGINT AS quantity_available,
       reorder_point::BIGINT AS reorder_point, (reorder_point - quantity_available)::BIGINT AS shortfall,
       min(flagged_on) AS below_since
FROM latest_counts JOIN dim_product USING (product_id) JOIN last_runs USING (store_id, product_id)
WHERE is_below_reorder_point AND is_active
GROUP BY ALL
