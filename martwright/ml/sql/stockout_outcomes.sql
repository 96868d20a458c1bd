-- uses: stock_counts
SELECT now.snapshot_date, store_id, product_id, bool_or(later.quantity_available <= 0) AS ran_out
FROM stock_counts now JOIN stock_counts later USING (store_id, product_id)
WHERE now.snapshot_date >= '2026-07-01' AND now.quantity_available > 0
  AND later.snapshot_date - now.snapshot_date BETWEEN 1 AND 7 AND later.quantity_available IS NOT NULL
GROUP BY ALL
