WITH lags AS (
    SELECT 'orders' AS feed, _ingested_at::DATE - order_date::DATE AS lag_days
    FROM raw_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at, _batch_id) = 1
    UNION ALL
    SELECT 'inventory_snapshots', min(_ingested_at)::DATE - snapshot_date
    FROM raw_inventory_snapshots
    GROUP BY snapshot_date, store_id, product_id
)
SELECT feed, lag_days::INT AS lag_days, count(*) AS records, cumulative_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY feed ORDER BY lag_days) AS cumulative_share FROM lags)
GROUP BY ALL
