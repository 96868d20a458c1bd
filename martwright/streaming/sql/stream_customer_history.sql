-- uses: customers_snapshot
SELECT customer_id, opened_batch_id, email, city, loyalty_tier, valid_from, valid_to, valid_to IS NULL AS is_current
FROM customers_snapshot
