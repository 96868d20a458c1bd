-- uses: basket_contents
WITH RECURSIVE occurrences(order_id, product_ids) AS (
    SELECT order_id, [product_id] FROM basket_contents
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id)
    FROM occurrences JOIN basket_contents USING (order_id)
    WHERE product_id > product_ids[-1] AND len(product_ids) < 4
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= 10
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS baskets,
       count(*) / (SELECT count(DISTINCT order_id) FROM basket_contents) AS support
FROM occurrences
WHERE len(product_ids) > 1
GROUP BY product_ids
