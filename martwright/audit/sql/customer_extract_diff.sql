-- uses: clean_customers, customer_extracts
WITH sightings AS (
    SELECT run, customer_id, updated_at,
           to_json([first_name, last_name, email, phone, address_line1, city, state, postal_code, country,
                    loyalty_tier, signup_date::VARCHAR]) AS content
    FROM clean_customers JOIN customer_extracts USING (_batch_id)
), compared AS (
    SELECT coalesce(now.run, before.run + 1) AS run, before.run IS NULL AS is_added, now.run IS NULL AS is_removed,
           now.content <> before.content AS differs, (now.updated_at > before.updated_at) IS TRUE AS advanced
    FROM sightings now
    FULL JOIN sightings before ON before.customer_id = now.customer_id AND before.run + 1 = now.run
)
SELECT _batch_id AS batch_id, count(*) FILTER (is_added) AS added, count(*) FILTER (is_removed) AS removed,
       count(*) FILTER (differs AND advanced) AS changed,
       count(*) FILTER (NOT differs AND advanced) AS touched,
       count(*) FILTER (differs AND NOT advanced) AS silently_changed,
       count(*) FILTER (NOT differs AND NOT advanced) AS unchanged
FROM compared JOIN customer_extracts USING (run)
GROUP BY ALL
