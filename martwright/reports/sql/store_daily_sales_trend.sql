-- uses: completed_lines
WITH kept AS (
    SELECT * FROM completed_lines WHERE store_is_known AND in_calendar
), grid AS (
    SELECT store_id,
           unnest((SELECT generate_series(min(order_day), max(order_day), INTERVAL 1 DAY) FROM kept))::DATE AS order_day
    FROM dim_store
), daily AS (
    SELECT store_id, order_day AS calendar_date, count(DISTINCT order_id) AS order_count,
           sum(coalesce(line_total, 0)) AS revenue
    FROM grid LEFT JOIN kept USING (store_id, order_day)
    GROUP BY ALL
)
SELECT *,
       sum(revenue) OVER (PARTITION BY store_id ORDER BY calendar_date RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY store_id, date_trunc('quarter', calendar_date) ORDER BY calendar_date) AS revenue_qtd,
       (SELECT revenue FROM daily earlier
        WHERE earlier.store_id = daily.store_id AND earlier.calendar_date = daily.calendar_date - 364) AS revenue_prior_year
FROM daily
