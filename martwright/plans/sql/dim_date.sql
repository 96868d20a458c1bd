SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS calendar_date, strftime(d, '%a') AS day_of_week,
       day(d)::INT AS day_of_month, month(d)::INT AS month_number, strftime(d, '%b') AS month_name,
       quarter(d)::INT AS quarter, year(d)::INT AS year, isodow(d) > 5 AS is_weekend,
       format('FY{}-Q{}', year(d), quarter(d)) AS fiscal_period
FROM generate_series(DATE '2024-01-01', DATE '2027-12-30', INTERVAL 1 DAY) AS days(d)
