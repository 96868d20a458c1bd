WITH rejects AS (
    SELECT source_file, date_trunc('month', rejected_at)::DATE AS month_start,
           list_distinct([trim(piece, ' ') FOR piece IN string_split(validation_error, ';') IF trim(piece, ' ') <> ''])
               AS reasons,
           count(*) OVER (PARTITION BY source_file, date_trunc('month', rejected_at)) AS total
    FROM rejected_records
)
SELECT source_file, month_start, reason, count(*) AS records,
       count(*) FILTER (len(reasons) = 1) AS sole_reason_records, count(*) / any_value(total) AS share
FROM (SELECT *, unnest(reasons) AS reason FROM rejects)
GROUP BY ALL
