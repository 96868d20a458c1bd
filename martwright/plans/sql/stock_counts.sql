SELECT * EXCLUDE (updated_at, _ingested_at, _source_file, _batch_id),
       quantity_on_hand - quantity_reserved AS quantity_available,
       quantity_available < reorder_point AS is_below_reorder_point
FROM raw_inventory_snapshots
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, store_id, product_id
    ORDER BY updated_at DESC NULLS LAST, _ingested_at DESC, quantity_on_hand DESC NULLS LAST,
             quantity_reserved DESC NULLS LAST, reorder_point DESC NULLS LAST
) = 1
