-- uses: newest_orders
WITH kept AS (
    SELECT * FROM newest_orders WHERE store_id IS NOT NULL AND order_day BETWEEN '2024-01-01' AND '2027-12-30'
), grid AS (
    SELECT store_id,
           unnest((SELECT generate_series(min(order_day), max(order_day), INTERVAL 1 DAY) FROM kept))::DATE AS order_day
    FROM (SELECT DISTINCT store_id FROM kept)
), usual AS (
    SELECT store_id, order_day, count(order_id) AS order_count,
           median(count(order_id)::DOUBLE) OVER (PARTITION BY store_id, isodow(order_day)) AS usual_orders
    FROM grid LEFT JOIN kept USING (store_id, order_day)
    GROUP BY store_id, order_day
)
SELECT *, median(abs(order_count - usual_orders)) OVER (PARTITION BY store_id, isodow(order_day)) AS spread,
       (order_count - usual_orders) / greatest(spread, 1) AS score, abs(score) > 5 AS is_anomaly
FROM usual
