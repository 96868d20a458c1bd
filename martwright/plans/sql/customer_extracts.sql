SELECT _batch_id, max(_ingested_at) AS run_time, row_number() OVER (ORDER BY max(_ingested_at), _batch_id) AS run
FROM raw_customers
GROUP BY _batch_id
