-- uses: stock_counts
WITH known AS (
    SELECT * FROM stock_counts WHERE snapshot_date BETWEEN '2024-01-01' AND '2027-12-30' AND quantity_on_hand IS NOT NULL
), grid AS (
    SELECT store_id, product_id,
           unnest(generate_series(min(snapshot_date), (SELECT max(snapshot_date) FROM known), INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM known
    GROUP BY store_id, product_id
)
SELECT g.*, snapshot_date AS counted_on, quantity_on_hand::BIGINT AS quantity_on_hand,
       quantity_available::BIGINT AS quantity_available, snapshot_date < calendar_date AS is_carried
FROM grid g
ASOF JOIN known k ON k.store_id = g.store_id AND k.product_id = g.product_id AND g.calendar_date >= k.snapshot_date
