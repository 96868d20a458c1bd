-- uses: completed_lines, customers_snapshot
WITH versions AS (
    SELECT * FROM customers_snapshot JOIN customer_extracts ON _batch_id = opened_batch_id
), credited AS (
    SELECT l.*, v.loyalty_tier AS tier_then, latest.loyalty_tier AS tier_now
    FROM completed_lines l
    LEFT JOIN versions v ON v.customer_id = l.customer_id AND v.valid_from <= order_date
                        AND order_date < coalesce(v.valid_to, 'infinity')
    LEFT JOIN versions latest ON latest.customer_id = l.customer_id AND latest.valid_to IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY v.run DESC) = 1
)
SELECT month_start, tier_then, tier_now, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(coalesce(line_total, 0)) AS revenue
FROM credited
GROUP BY ALL
