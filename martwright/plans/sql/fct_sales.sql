-- uses: int_order_items_enriched, dim_customer, dim_store
SELECT md5(order_item_id) AS sales_key, order_item_id, order_id, strftime(order_date, '%Y%m%d')::INT AS date_key,
       customer_key, product_key, store_key,
       l.* EXCLUDE (order_item_id, order_id, product_id, customer_id, store_id, order_date)
FROM int_order_items_enriched l
LEFT JOIN (SELECT * FROM dim_customer WHERE is_current) USING (customer_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_store USING (store_id)
