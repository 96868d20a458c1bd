-- uses: int_order_items_enriched
SELECT order_item_id, l.product_id, order_date, l.unit_cost AS cost_now, gross_margin_amount AS margin_now,
       p.unit_cost AS cost_then, p.updated_at AS cost_since,
       (line_total - p.unit_cost::DECIMAL(24, 2) * quantity)::DECIMAL(24, 2) AS margin_then
FROM int_order_items_enriched l
LEFT JOIN raw_products p ON p.product_id = l.product_id AND p.updated_at <= l.order_date
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY p.updated_at DESC, _ingested_at DESC, _batch_id DESC) = 1
