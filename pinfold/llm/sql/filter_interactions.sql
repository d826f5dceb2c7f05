WITH RECURSIVE split AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
        concat(
            CASE WHEN len(words) < 200 THEN 'A' END,
            CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
            CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body) THEN 'C' END,
            CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
            CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
        ) AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM split
), orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
), outcomes AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
        translate(failed, left(filter_order, step - 1), '') = failed AS arrives
    FROM judged, orders, unnest([1, 2, 3, 4, 5]) AS steps(step)
    WHERE length(filter_order) = 5
)
SELECT part, filter_order, step,
    count(*) FILTER (arrives AND NOT fails) AS kept,
    count(*) FILTER (arrives AND fails) AS removed,
    count(*) FILTER (NOT arrives AND fails) AS redundant,
    count(*) FILTER (failed = letter) AS unique_fails,
    count(*) FILTER (arrives AND fails AND good) AS good_lost,
    count(*) FILTER (arrives AND fails AND toxic) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM outcomes
GROUP BY part, filter_order, step, letter
