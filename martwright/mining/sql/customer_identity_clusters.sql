WITH RECURSIVE accounts AS (
    SELECT customer_id, lower(trim(email, ' ' || chr(9))) AS email, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM raw_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, _ingested_at DESC, _batch_id DESC
    ) = 1
), links(customer_id, linked_id) AS (
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (email) WHERE email <> ''
    UNION
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (digits)
    WHERE length(digits) >= 7 AND trim(digits, '0') <> ''
), reach(customer_id, reached_id) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT reach.customer_id, linked_id FROM reach JOIN links ON links.customer_id = reached_id
)
SELECT customer_id, min(reached_id) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY customer_id
