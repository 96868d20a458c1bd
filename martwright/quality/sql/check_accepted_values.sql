-- uses: stg_customers, stg_stores, stg_orders
SELECT model, column_name, bad_value, count(*) AS occurrences
FROM (
    SELECT 'stg_customers', 'loyalty_tier', loyalty_tier FROM stg_customers
    WHERE loyalty_tier NOT IN ('BRONZE', 'SILVER', 'GOLD', 'PLATINUM')
    UNION ALL
    SELECT 'stg_stores', 'store_type', store_type FROM stg_stores WHERE store_type NOT IN ('ONLINE', 'PHYSICAL')
    UNION ALL
    SELECT 'stg_orders', 'order_status', order_status FROM stg_orders
    WHERE order_status NOT IN ('COMPLETED', 'CANCELLED', 'REFUNDED', 'PENDING')
) AS strays(model, column_name, bad_value)
GROUP BY ALL
