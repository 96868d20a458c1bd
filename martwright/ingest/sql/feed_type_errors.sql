-- uses: valid_cells
SELECT batch_id, source_file, record_no, name AS column_name,
       CASE kind WHEN 'text' THEN 'TOO_LONG' WHEN 'date' THEN 'BAD_DATE'
                 WHEN 'time' THEN 'BAD_TIMESTAMP' ELSE 'BAD_NUMBER' END AS problem,
       text AS bad_value
FROM valid_cells
WHERE text IS NOT NULL AND kind IS NOT NULL AND CASE kind
    WHEN 'text' THEN length(text) <= size
    WHEN 'date' THEN strftime(try_cast(text AS DATE), '%Y-%m-%d') = text AND text LIKE '____-%' AND text > '0001'
    WHEN 'time' THEN strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text AND text LIKE '____-%' AND text > '0001'
    ELSE regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
         AND if(size = 2, try_cast(text AS DECIMAL(12, 2)), try_cast(text AS DECIMAL(10, 0))) IS NOT NULL
END IS NOT TRUE
