-- uses: load_outcomes
-- Every record that reaches a raw table, as a map from column name to text.
SELECT map(list(name ORDER BY name), list(text ORDER BY name)) AS field,
       _ingested_at, source_file AS _source_file, batch_id AS _batch_id
FROM valid_cells
JOIN load_outcomes USING (batch_id, source_file)
JOIN (SELECT batch_id, max(received_at) AS _ingested_at FROM feed_files GROUP BY ALL) USING (batch_id)
WHERE status <> 'FAILED'
GROUP BY batch_id, source_file, record_no, _ingested_at
