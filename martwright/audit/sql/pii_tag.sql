-- uses: dim_customer
WITH cells AS (
    UNPIVOT (SELECT customer_id AS owner, COLUMNS(*)::VARCHAR FROM dim_customer)
    ON COLUMNS(* EXCLUDE (owner)) INTO NAME column_name VALUE text
)
SELECT column_name,
       CASE WHEN column_name LIKE '%_name' THEN 'NAME'
            WHEN column_name IN ('email', 'phone') THEN upper(column_name) END AS pii_class,
       count(text) AS filled_rows, count(DISTINCT owner) AS customers
FROM unnest(['customer_key', 'customer_id', 'first_name', 'last_name', 'email', 'phone', 'city', 'state', 'country',
             'loyalty_tier', 'signup_date', 'valid_from', 'valid_to', 'is_current']) AS declared(column_name)
LEFT JOIN cells USING (column_name)
GROUP BY ALL
