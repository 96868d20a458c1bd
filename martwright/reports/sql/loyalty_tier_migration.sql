-- uses: customers_snapshot
WITH steps AS (
    SELECT customer_id, date_trunc('month', valid_from)::DATE AS month_start,
           lag(loyalty_tier) OVER versions AS from_tier, loyalty_tier AS to_tier, lag(run) OVER versions AS earlier_run,
           ['BRONZE', 'SILVER', 'GOLD', 'PLATINUM'] AS ladder
    FROM customers_snapshot JOIN customer_extracts ON _batch_id = opened_batch_id
    WINDOW versions AS (PARTITION BY customer_id ORDER BY run)
)
SELECT month_start, from_tier, to_tier,
       CASE sign(list_position(ladder, to_tier) - list_position(ladder, from_tier))
           WHEN 1 THEN 'UP' WHEN -1 THEN 'DOWN' ELSE 'OTHER' END AS direction,
       count(*) AS moves, count(DISTINCT customer_id) AS customers
FROM steps
WHERE earlier_run IS NOT NULL AND from_tier IS DISTINCT FROM to_tier
GROUP BY ALL
