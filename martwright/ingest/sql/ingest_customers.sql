-- uses: loaded_records
SELECT field['customer_id'] AS customer_id,
       field['first_name'] AS first_name,
       field['last_name'] AS last_name,
       field['email'] AS email,
       field['phone'] AS phone,
       field['address_line1'] AS address_line1,
       field['city'] AS city,
       field['state'] AS state,
       field['postal_code'] AS postal_code,
       field['country'] AS country,
       field['loyalty_tier'] AS loyalty_tier,
       field['signup_date']::DATE AS signup_date,
       field['updated_at']::TIMESTAMP AS updated_at,
       _ingested_at, _source_file, _batch_id
FROM loaded_records
WHERE _source_file = 'customers.csv'
