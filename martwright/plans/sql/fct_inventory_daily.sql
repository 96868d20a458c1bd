-- uses: stock_counts, dim_product, dim_store
SELECT md5(concat_ws('-', snapshot_date, store_id, product_id)) AS inventory_key,
       strftime(snapshot_date, '%Y%m%d')::INT AS date_key, store_key, product_key,
       quantity_on_hand, quantity_reserved, quantity_available, reorder_point, is_below_reorder_point
FROM stock_counts LEFT JOIN dim_store USING (store_id) LEFT JOIN dim_product USING (product_id)
