-- uses: latest_counts, completed_lines
SELECT *, if(units_28d > 0, quantity_available * 28 / units_28d, NULL) AS days_of_supply
FROM (
    SELECT c.store_id, c.product_id, snapshot_date, quantity_available::BIGINT AS quantity_available,
           coalesce(sum(quantity), 0)::BIGINT AS units_28d
    FROM latest_counts c
    LEFT JOIN completed_lines l ON l.store_id = c.store_id AND l.product_id = c.product_id
                               AND order_day BETWEEN snapshot_date - 27 AND snapshot_date
    GROUP BY ALL
)
