WITH split AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text, true AS is_document FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, words[start:start + 9] AS passage
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS start FROM split)
    WHERE is_document IS NULL AND len(words) > 0
), following AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split WHERE is_document)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(place, place + len(passage))) AS place
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(passage)) FROM windows)) AS size FROM following)
    JOIN windows ON passage = ahead[:size] AND len(passage) = size
)
SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT h.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT h.item_id, ',' ORDER BY h.item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM split LEFT JOIN hits h USING (doc_id)
WHERE is_document
GROUP BY doc_id
