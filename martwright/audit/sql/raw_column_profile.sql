-- uses: feed_columns
-- Unpivoting leaves out nulls. _batch_id is never null, so its cells count the rows.
WITH cells(source_file, name, text) AS (
    SELECT 'customers.csv', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_customers) ON COLUMNS(*))
    UNION ALL
    SELECT 'products.csv', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_products) ON COLUMNS(*))
    UNION ALL
    SELECT 'stores.csv', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_stores) ON COLUMNS(*))
    UNION ALL
    SELECT 'orders.csv', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_orders) ON COLUMNS(*))
    UNION ALL
    SELECT 'order_items.csv', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_order_items) ON COLUMNS(*))
    UNION ALL
    SELECT 'inventory_snapshots.csv', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_inventory_snapshots) ON COLUMNS(*))
)
SELECT 'raw_' || replace(source_file, '.csv', '') AS table_name, name AS column_name,
       coalesce(any_value(table_rows), 0) AS row_count, row_count - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count,
       if(kind = 'text', count(*) FILTER (regexp_matches(text, '^[ \t]|[ \t]$')), NULL) AS padded_count,
       if(kind = 'text', max(length(text)), NULL)::INT AS max_length
FROM feed_columns
LEFT JOIN (SELECT source_file, count(*) AS table_rows FROM cells WHERE name = '_batch_id' GROUP BY ALL) USING (source_file)
LEFT JOIN cells USING (source_file, name)
GROUP BY source_file, name, kind
