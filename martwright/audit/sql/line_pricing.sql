WITH priced AS (
    SELECT *, (unit_price::DECIMAL(24, 2) * quantity)::DECIMAL(24, 2) AS gross_amount FROM raw_order_items
)
SELECT order_item_id, _batch_id AS batch_id, gross_amount,
       [pct FOR pct IN [0, 5, 10, 15, 20] IF round(gross_amount * pct * 0.01, 2) = discount_amount][1] AS discount_pct,
       (gross_amount - discount_amount)::DECIMAL(24, 2) AS expected_total,
       CASE WHEN unit_price IS NULL OR discount_amount IS NULL OR line_total IS NULL THEN 'INCOMPLETE'
            WHEN line_total <> expected_total THEN 'WRONG_TOTAL'
            WHEN discount_pct IS NULL THEN 'ODD_DISCOUNT'
            ELSE 'OK' END AS verdict
FROM priced
