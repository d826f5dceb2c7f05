-- uses: listing_entries
WITH chosen AS (
    SELECT name, requires
    FROM listing_entries
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY repository = 'local' DESC, line_no DESC) = 1
), edges AS (
    SELECT DISTINCT name, regexp_extract(element, '^[^<>=]*') AS requirement
    FROM (SELECT name, unnest(requires) AS element FROM chosen)
)
SELECT name, requirement, requirement IN (SELECT name FROM listing_entries) AS is_listed
FROM edges
WHERE requirement <> ''
