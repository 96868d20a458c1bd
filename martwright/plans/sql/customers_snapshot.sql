-- uses: clean_customers, customer_extracts
-- Walks through the extracts one at a time, tracking which run opened each customer's open version.
WITH RECURSIVE sightings AS (
    SELECT * FROM clean_customers JOIN customer_extracts USING (_batch_id)
), walk(customer_id, run, opened_in, valid_from) AS (
    SELECT DISTINCT customer_id, 0::BIGINT, NULL::BIGINT, NULL::TIMESTAMP FROM sightings
    UNION ALL
    SELECT w.customer_id, e.run,
           CASE WHEN s.run IS NULL OR w.opened_in IS NULL OR s.updated_at > w.valid_from THEN s.run
                ELSE w.opened_in END,
           CASE WHEN s.run IS NULL OR w.opened_in IS NULL OR s.updated_at > w.valid_from THEN s.updated_at
                ELSE w.valid_from END
    FROM walk w
    JOIN customer_extracts e ON e.run = w.run + 1
    LEFT JOIN sightings s ON s.customer_id = w.customer_id AND s.run = e.run
), versions AS (
    SELECT customer_id, opened_in, max(run) + 1 AS closed_in FROM walk WHERE opened_in IS NOT NULL GROUP BY ALL
)
SELECT s.* EXCLUDE (_ingested_at, _source_file, _batch_id, run_time, run),
       s.updated_at AS valid_from,
       coalesce(successor.updated_at, closing.run_time) AS valid_to,
       s._batch_id AS opened_batch_id
FROM versions v
JOIN sightings s ON s.customer_id = v.customer_id AND s.run = v.opened_in
LEFT JOIN customer_extracts closing ON closing.run = v.closed_in
LEFT JOIN sightings successor ON successor.customer_id = v.customer_id AND successor.run = v.closed_in
