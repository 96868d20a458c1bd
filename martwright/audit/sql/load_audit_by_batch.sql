SELECT batch_id, source_file, count(*) AS rows_read, count(*) FILTER (is_loaded) AS rows_loaded,
       rows_read - rows_loaded AS rows_rejected, rows_rejected / rows_read AS reject_rate,
       if(rows_rejected > 0, 'PARTIAL', 'SUCCESS') AS status, max(written_at) AS last_write_at
FROM (
    SELECT batch_id, source_file, rejected_at AS written_at, false AS is_loaded FROM rejected_records
    UNION ALL SELECT _batch_id, _source_file, _ingested_at, true FROM raw_customers
    UNION ALL SELECT _batch_id, _source_file, _ingested_at, true FROM raw_products
    UNION ALL SELECT _batch_id, _source_file, _ingested_at, true FROM raw_stores
    UNION ALL SELECT _batch_id, _source_file, _ingested_at, true FROM raw_orders
    UNION ALL SELECT _batch_id, _source_file, _ingested_at, true FROM raw_order_items
    UNION ALL SELECT _batch_id, _source_file, _ingested_at, true FROM raw_inventory_snapshots
)
GROUP BY batch_id, source_file
