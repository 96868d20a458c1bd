WITH ranked AS (
    SELECT *, quantity_on_hand - quantity_reserved AS available, row_number() OVER (
        ORDER BY snapshot_date, updated_at NULLS FIRST, _ingested_at, quantity_on_hand NULLS FIRST,
                 quantity_reserved NULLS FIRST, reorder_point NULLS FIRST
    ) AS precedence
    FROM raw_inventory_snapshots
), standing AS (
    SELECT DISTINCT _ingested_at AS changed_at,
           max(precedence) OVER (PARTITION BY store_id, product_id ORDER BY _ingested_at) AS precedence
    FROM ranked
)
SELECT store_id, product_id, changed_at, if(available < ranked.reorder_point, 'RAISED', 'CLEARED') AS alert_event,
       snapshot_date, available::BIGINT AS quantity_available, ranked.reorder_point::BIGINT AS reorder_point
FROM standing JOIN ranked USING (precedence)
WHERE available IS NOT NULL AND ranked.reorder_point IS NOT NULL
QUALIFY alert_event <> lag(alert_event, 1, 'CLEARED') OVER (PARTITION BY store_id, product_id ORDER BY changed_at)
