-- uses: readable_files
-- The list holds the words that the feeds use for "no value".
SELECT batch_id, source_file, row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS record_no, [
    CASE WHEN field NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN field END
    FOR field IN list_resize(fields, len(header))
] AS field_values
FROM readable_files JOIN split_lines USING (file_id)
WHERE line_id IS NOT NULL
