WITH contents AS (
    SELECT 'orders' AS feed, _batch_id, _ingested_at, to_json(struct_pack(*COLUMNS('^[^_]'))) AS content FROM raw_orders
    UNION ALL
    SELECT 'order_items', _batch_id, _ingested_at, to_json(struct_pack(*COLUMNS('^[^_]'))) FROM raw_order_items
    UNION ALL
    SELECT 'inventory_snapshots', _batch_id, _ingested_at, to_json(struct_pack(*COLUMNS('^[^_]')))
    FROM raw_inventory_snapshots
), started AS (
    SELECT *, min(_ingested_at) OVER (PARTITION BY feed, _batch_id) AS started_at FROM contents
), judged AS (
    SELECT *, rank() OVER (PARTITION BY feed, content ORDER BY started_at, _batch_id) > 1 AS is_repeat FROM started
)
SELECT feed, _batch_id AS batch_id, count(*) AS row_count, count(*) FILTER (is_repeat) AS repeated_rows,
       bool_and(is_repeat) AS is_full_repeat
FROM judged
GROUP BY ALL
