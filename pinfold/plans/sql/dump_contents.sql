-- Each name in each dump, with its greatest version.
SELECT host, fields[1] AS name, max(fields[2]) AS version, bool_or(is_explicit IS TRUE) AS is_explicit, captured_at
FROM (SELECT *, regexp_extract_all(line, '[^ \t\r\n]+') AS fields FROM inventory_lines)
WHERE len(fields) >= 2
GROUP BY host, captured_at, fields[1]
