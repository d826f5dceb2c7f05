-- The lines of the listing that have at least three fields.
SELECT line_no, fields[1] AS repository, fields[2] AS name, fields[3] AS version, requires
FROM (SELECT *, regexp_extract_all(line, '[^ \t\r\n]+') AS fields FROM repo_lines)
WHERE len(fields) >= 3
