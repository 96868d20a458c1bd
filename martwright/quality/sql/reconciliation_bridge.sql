WITH fates AS (
    SELECT _batch_id, line_total, CASE
        WHEN row_number() OVER (
            PARTITION BY order_item_id ORDER BY updated_at DESC NULLS LAST, _ingested_at DESC, _batch_id DESC
        ) > 1 THEN 'SUPERSEDED'
        WHEN order_id IN (SELECT order_id FROM raw_orders) THEN 'IN_FACT'
        WHEN order_id IN (
            SELECT try(raw_record ->> 'order_id') FROM rejected_records WHERE source_file = 'orders.csv'
        ) THEN 'ORDER_QUARANTINED'
        ELSE 'ORDER_MISSING'
    END AS fate
    FROM raw_order_items
)
SELECT _batch_id AS batch_id, fate, count(*) AS line_count, sum(coalesce(line_total, 0)) AS revenue
FROM fates
GROUP BY ALL
