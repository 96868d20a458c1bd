-- uses: stock_counts
WITH empty AS (
    SELECT store_id, product_id, snapshot_date AS day FROM stock_counts WHERE quantity_available <= 0
), starts AS (
    SELECT * FROM empty EXCEPT SELECT store_id, product_id, day + 1 FROM empty
), ends AS (
    SELECT * FROM empty EXCEPT SELECT store_id, product_id, day - 1 FROM empty
), episodes AS (
    SELECT store_id, product_id, starts.day AS start_date, min(ends.day) AS end_date
    FROM starts JOIN ends USING (store_id, product_id)
    WHERE ends.day >= starts.day
    GROUP BY ALL
)
SELECT e.*, (end_date - start_date + 1)::INT AS days_out,
       CASE WHEN bool_or(snapshot_date = end_date + 1 AND quantity_available > 0) THEN 'RESTOCK'
            WHEN bool_or(snapshot_date > end_date) THEN 'GAP'
            ELSE 'OPEN' END AS ended_by
FROM episodes e JOIN stock_counts USING (store_id, product_id)
GROUP BY ALL
