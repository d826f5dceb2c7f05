-- The columns of language_model_scores that follow from token counts alone.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), checksums AS (
    -- The CRC-32 of each id's digits, bit by bit.
    SELECT doc_id, xor(list_reduce(
        flatten(list_transform(
            string_split(doc_id::VARCHAR, ''), lambda digit: list_transform(range(8), lambda n: (ascii(digit) >> n) & 1)
        )),
        lambda state, next_bit: xor(state >> 1, (xor(state, next_bit) & 1) * 3988292384),
        4294967295
    ), 4294967295) % 10 = 0 AS held_out
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(words, '')) AS token FROM split JOIN checksums USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1) / (SELECT sum(c) + 0.1::DOUBLE * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
