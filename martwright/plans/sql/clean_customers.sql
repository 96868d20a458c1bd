SELECT * REPLACE (
    trim(first_name, ' ') AS first_name,
    trim(last_name, ' ') AS last_name,
    lower(trim(email, ' ')) AS email,
    upper(loyalty_tier) AS loyalty_tier
)
FROM raw_customers
