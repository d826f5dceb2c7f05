-- uses: normalize_requests
-- The built-in edit distance counts bytes, so edits are spelled out on characters.
WITH candidates AS (
    SELECT lower(source) AS requested, count(*) AS n_requests
    FROM normalize_requests
    WHERE is_aur AND source <> '' AND lower(source) NOT IN (SELECT name FROM packages)
        AND length(lower(source)) <= (SELECT max(length(name)) + 1 FROM packages)
    GROUP BY lower(source)
), shortened AS (
    SELECT word, place, substr(word, 1, place - 1) || substr(word, place + 1) AS rest
    FROM (
        SELECT word, unnest(generate_series(1, length(word))) AS place
        FROM (SELECT requested AS word FROM candidates UNION SELECT name FROM packages)
    )
), neighbours AS (
    SELECT a.word AS requested, b.word AS similar_to FROM shortened a JOIN shortened b USING (place, rest)
    UNION SELECT word, rest FROM shortened
    UNION SELECT rest, word FROM shortened
)
SELECT requested, similar_to, n_requests
FROM neighbours JOIN candidates USING (requested)
WHERE similar_to IN (SELECT name FROM packages)
