-- uses: loaded_records
SELECT field['product_id'] AS product_id,
       field['sku'] AS sku,
       field['product_name'] AS product_name,
       field['category'] AS category,
       field['subcategory'] AS subcategory,
       field['brand'] AS brand,
       field['unit_cost']::DECIMAL(12, 2) AS unit_cost,
       field['unit_price']::DECIMAL(12, 2) AS unit_price,
       field['is_active'] AS is_active,
       field['created_at']::TIMESTAMP AS created_at,
       field['updated_at']::TIMESTAMP AS updated_at,
       _ingested_at, _source_file, _batch_id
FROM loaded_records
WHERE _source_file = 'products.csv'
