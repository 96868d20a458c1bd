-- uses: stg_customers, stg_products, stg_stores, stg_orders, stg_order_items, stg_inventory_snapshots, int_inventory_enriched, dim_date, fct_sales, fct_inventory_daily
SELECT model, layer, row_count, line_total_sum::DECIMAL(38, 2) AS line_total_sum, on_hand_sum::BIGINT AS on_hand_sum
FROM (
    SELECT 'stg_customers', 'staging', count(*), NULL, NULL FROM stg_customers
    UNION ALL SELECT 'stg_products', 'staging', count(*), NULL, NULL FROM stg_products
    UNION ALL SELECT 'stg_stores', 'staging', count(*), NULL, NULL FROM stg_stores
    UNION ALL SELECT 'stg_orders', 'staging', count(*), NULL, NULL FROM stg_orders
    UNION ALL SELECT 'stg_order_items', 'staging', count(*), sum(line_total), NULL FROM stg_order_items
    UNION ALL SELECT 'stg_inventory_snapshots', 'staging', count(*), NULL, sum(quantity_on_hand) FROM stg_inventory_snapshots
    UNION ALL SELECT 'int_order_items_enriched', 'intermediate', count(*), sum(line_total), NULL FROM int_order_items_enriched
    UNION ALL SELECT 'int_inventory_enriched', 'intermediate', count(*), NULL, sum(quantity_on_hand) FROM int_inventory_enriched
    UNION ALL SELECT 'customers_snapshot', 'snapshots', count(*), NULL, NULL FROM customers_snapshot
    UNION ALL SELECT 'dim_customer', 'analytics', count(*), NULL, NULL FROM dim_customer
    UNION ALL SELECT 'dim_product', 'analytics', count(*), NULL, NULL FROM dim_product
    UNION ALL SELECT 'dim_store', 'analytics', count(*), NULL, NULL FROM dim_store
    UNION ALL SELECT 'dim_date', 'analytics', count(*), NULL, NULL FROM dim_date
    UNION ALL SELECT 'fct_sales', 'analytics', count(*), sum(line_total), NULL FROM fct_sales
    UNION ALL SELECT 'fct_inventory_daily', 'analytics', count(*), NULL, sum(quantity_on_hand) FROM fct_inventory_daily
) AS measured(model, layer, row_count, line_total_sum, on_hand_sum)
