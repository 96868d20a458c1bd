-- uses: completed_lines
SELECT store_id, category, order_day, sum(quantity)::BIGINT AS units
FROM completed_lines
WHERE quantity BETWEEN 1 AND 100 AND store_is_known AND category IS NOT NULL AND in_calendar
GROUP BY ALL
