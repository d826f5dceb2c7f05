-- Each exported file once, with its text and lines unless it is binary.
WITH decoded AS (
    SELECT *, CASE WHEN NOT contains(try(decode(content)), chr(0)) THEN try(decode(content)) END AS text
    FROM (SELECT DISTINCT * FROM tree_files)
)
SELECT *,
    CASE WHEN text = '' OR ends_with(text, chr(10)) THEN array_pop_back(string_split(text, chr(10)))
        ELSE string_split(text, chr(10)) END AS lines
FROM decoded
