-- uses: dim_date, fct_sales
WITH ids(model, column_name, id) AS (
    SELECT 'dim_date', 'date_key', list(date_key::VARCHAR) FROM dim_date
    UNION ALL SELECT 'dim_customer', 'customer_key', list(customer_key) FROM dim_customer
    UNION ALL SELECT 'dim_product', 'product_key', list(product_key) FROM dim_product
    UNION ALL SELECT 'dim_product', 'product_id', list(product_id) FROM dim_product
    UNION ALL SELECT 'dim_store', 'store_key', list(store_key) FROM dim_store
    UNION ALL SELECT 'dim_store', 'store_id', list(store_id) FROM dim_store
    UNION ALL SELECT 'fct_sales', 'sales_key', list(sales_key) FROM fct_sales
    UNION ALL SELECT 'fct_sales', 'order_item_id', list(order_item_id) FROM fct_sales
), results(model, column_name, check_name, failures) AS (
    SELECT model, column_name, 'unique',
           (SELECT count(*) FROM (SELECT 1 FROM unnest(id) AS u(v) GROUP BY v HAVING count(v) > 1))
    FROM ids
    UNION ALL SELECT model, column_name, 'not_null', coalesce(len(id) - list_count(id), 0) FROM ids
    UNION ALL SELECT 'dim_customer', 'customer_id', 'not_null', count(*) FROM dim_customer WHERE customer_id IS NULL
    UNION ALL SELECT 'fct_sales', 'date_key', 'not_null', count(*) FROM fct_sales WHERE date_key IS NULL
    UNION ALL SELECT 'fct_sales', 'date_key', 'relationships', count(date_key)
              FROM fct_sales ANTI JOIN dim_date USING (date_key)
    UNION ALL SELECT 'fct_sales', 'customer_key', 'relationships', count(customer_key)
              FROM fct_sales ANTI JOIN dim_customer USING (customer_key)
    UNION ALL SELECT 'fct_sales', 'product_key', 'relationships', count(product_key)
              FROM fct_sales ANTI JOIN dim_product USING (product_key)
    UNION ALL SELECT 'fct_sales', 'store_key', 'relationships', count(store_key)
              FROM fct_sales ANTI JOIN dim_store USING (store_key)
    UNION ALL SELECT 'fct_sales', 'quantity', 'between', count(*) FROM fct_sales WHERE quantity NOT BETWEEN 1 AND 100
    UNION ALL SELECT 'fct_sales', 'line_total', 'between', count(*)
              FROM fct_sales WHERE line_total NOT BETWEEN 0 AND 100000
    UNION ALL SELECT 'fct_sales', 'gross_margin_pct', 'between', count(*)
              FROM fct_sales WHERE gross_margin_pct NOT BETWEEN 0 AND 1
)
SELECT *, failures = 0 AS passed FROM results
