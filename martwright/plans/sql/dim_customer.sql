-- uses: customers_snapshot
SELECT md5(customer_id || '-' || coalesce(strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f'), '_dbt_utils_surrogate_key_null_'))
           AS customer_key,
       * EXCLUDE (address_line1, postal_code, updated_at, opened_batch_id),
       valid_to IS NULL AS is_current
FROM customers_snapshot
