WITH steps AS (
    SELECT order_id, lag(upper(order_status)) OVER deliveries AS from_status, upper(order_status) AS to_status,
           (epoch_us(updated_at) - lag(epoch_us(updated_at)) OVER deliveries) / 3.6e9 AS hours
    FROM raw_orders
    WHERE updated_at IS NOT NULL
    WINDOW deliveries AS (PARTITION BY order_id ORDER BY updated_at, _ingested_at, _batch_id)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
       avg(hours) AS mean_hours, max(hours) AS max_hours
FROM steps
WHERE hours IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY ALL
