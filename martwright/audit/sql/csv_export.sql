SELECT _batch_id AS batch_id,
       nullif(COLUMNS(* EXCLUDE (signup_date, updated_at, _ingested_at, _source_file, _batch_id)), ''),
       signup_date, date_trunc('second', updated_at) AS updated_at
FROM raw_customers
