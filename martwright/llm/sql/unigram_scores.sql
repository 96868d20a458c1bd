-- Each document's log10 probability under add-0.1 unigram counts of the documents that are not held out.
-- DuckDB has no CRC-32, so it is worked out bit by bit over the digits of the id.
WITH folded AS (
    SELECT
        row_number() OVER () AS row_id,
        doc_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text,
        flatten(list_transform(
            string_split(doc_id::VARCHAR, ''), lambda digit: list_transform(range(8), lambda i: (ascii(digit) >> i) & 1)
        )) AS id_bits,
        xor(list_reduce(
            id_bits, lambda crc, b: xor(crc >> 1, 3988292384 * (xor(crc, b) & 1)), 4294967295
        ), 4294967295) % 10 = 0 AS held_out
    FROM documents
), tokens AS (
    SELECT row_id, doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || [' ']) AS token
    FROM folded
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS words FROM counts
)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(n) AS n_known,
    train_tokens,
    sum(log10((coalesce(n, 0) + 0.1) / (train_tokens + 0.1 * (words + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_id, doc_id, held_out, train_tokens
