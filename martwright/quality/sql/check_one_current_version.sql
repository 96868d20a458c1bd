-- uses: dim_customer
SELECT customer_id, count(*) FILTER (is_current) AS current_row_count, count(*) AS version_count,
       max(valid_to) AS last_valid_to, current_row_count > 1 AS failed
FROM dim_customer
GROUP BY customer_id
HAVING current_row_count <> 1
