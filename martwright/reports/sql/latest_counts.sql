-- uses: stock_counts
SELECT * FROM stock_counts QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY store_id, product_id)
