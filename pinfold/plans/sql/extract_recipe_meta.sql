-- uses: file_texts
WITH asked AS (
    SELECT git_url, rev, path, list_transform(lines, lambda line: split_part(line, '#', 1)) AS code,
        unnest(['pkgname', 'pkgbase', 'pkgver', 'pkgrel', 'epoch']) AS variable
    FROM file_texts
    WHERE string_split(path, '/')[-1] = 'PKGBUILD'
), code_lines AS (
    SELECT git_url, rev, path, variable, unnest(code) AS line, generate_subscripts(code, 1) AS place FROM asked
), assigned AS (
    SELECT git_url, rev, path, variable,
        string_agg(
            nullif(substr(line, instr(line, variable || '=') + length(variable) + 1), ''), chr(10) ORDER BY place
        ) AS raw
    FROM code_lines
    WHERE contains(line, variable || '=')
        AND list_contains(regexp_extract_all(line, '[A-Za-z0-9_]+='), variable || '=')
    GROUP BY git_url, rev, path, variable
), trimmed AS (
    SELECT git_url, rev, path, variable, raw, trim(raw, ' ' || chr(9) || chr(13)) AS bare
    FROM asked LEFT JOIN assigned USING (git_url, rev, path, variable)
), unquoted AS (
    SELECT *, CASE WHEN regexp_full_match(bare, '".*"|''.*''') THEN bare[2:-2] ELSE bare END AS word FROM trimmed
)
SELECT git_url, rev, path, variable, raw,
    CASE WHEN regexp_full_match(word, '[A-Za-z0-9@._+~-]+') THEN word END AS literal
FROM unquoted
