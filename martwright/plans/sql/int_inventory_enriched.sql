SELECT snapshot_date, store_id, product_id, quantity_on_hand, quantity_reserved,
       (quantity_on_hand - quantity_reserved)::DECIMAL(11, 0) AS quantity_available, reorder_point,
       quantity_available < reorder_point AS is_below_reorder_point
FROM raw_inventory_snapshots
