-- uses: completed_lines
WITH cohorts AS (
    SELECT customer_id, min(month_start) AS cohort_month, count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM completed_lines
    WHERE in_calendar
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(coalesce(line_total, 0)) AS revenue
FROM completed_lines JOIN cohorts USING (customer_id)
WHERE in_calendar
GROUP BY cohort_month, months_since, cohort_size
