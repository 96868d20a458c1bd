SELECT order_id, customer_id, store_id, order_date, order_date::DATE AS order_day,
       strftime(order_date, '%Y%m%d')::INT AS date_key, date_trunc('month', order_date)::DATE AS month_start,
       upper(order_status) AS order_status, upper(payment_method) AS payment_method, upper(currency) AS currency
FROM raw_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _ingested_at DESC, _batch_id DESC) = 1
