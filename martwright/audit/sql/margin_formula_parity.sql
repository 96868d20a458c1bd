-- uses: int_order_items_enriched
WITH lines AS (
    SELECT order_item_id, nullif(line_total, 0)::DECIMAL(24, 2) AS total, unit_cost::DECIMAL(24, 2) * quantity AS cost
    FROM int_order_items_enriched
)
SELECT order_item_id, (total - cost) / total AS true_ratio, total - cost / total AS as_written,
       (total - cost) * sign(total) BETWEEN 0 AND abs(total) AS true_in_range,
       (total * total - cost) * sign(total) BETWEEN 0 AND abs(total) AS as_written_in_range
FROM lines
