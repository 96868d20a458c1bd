SELECT *
FROM (
    SELECT order_item_id, _batch_id AS batch_id, order_id, _ingested_at + INTERVAL 48 HOURS AS deadline, line_total
    FROM raw_order_items
) line
WHERE deadline < greatest((SELECT max(_ingested_at) FROM raw_order_items), (SELECT max(_ingested_at) FROM raw_orders))
  AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = line.order_id AND o._ingested_at <= deadline)
