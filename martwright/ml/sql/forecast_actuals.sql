-- uses: daily_demand
SELECT store_id, category, order_day AS forecast_date, coalesce(units, 0) AS actual_units
FROM (
    SELECT *, DATE '2026-07-04' + unnest(range(28))::INT AS order_day
    FROM (SELECT DISTINCT store_id, category FROM daily_demand WHERE order_day < '2026-07-04')
)
LEFT JOIN daily_demand USING (store_id, category, order_day)
