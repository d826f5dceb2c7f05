-- uses: changed_lines, file_texts
WITH mentions AS (
    SELECT DISTINCT git_url, rev, path, lower(host) AS host
    FROM (
        SELECT git_url, rev, path,
            unnest(regexp_extract_all(split_part(line, '#', 1), '://([A-Za-z0-9.-]+)', 1)) AS host
        FROM (SELECT git_url, rev, path, unnest(lines) AS line FROM file_texts)
    )
), approved AS (
    SELECT p.name, m.host
    FROM packages p JOIN mentions m ON m.git_url = p.git_url AND m.rev = p.pinned_rev AND m.path = p.pkgbuild_path
)
SELECT c.name, m.host AS new_host, c.head_rev,
    (SELECT count(*) FROM approved a WHERE a.host = m.host) AS n_approved_users
FROM changed_lines c
JOIN packages p ON p.name = c.name AND p.pkgbuild_path = c.path
JOIN mentions m ON m.git_url = c.git_url AND m.rev = c.head_rev AND m.path = c.path
WHERE c.change = 'modified' AND c.old_lines IS NOT NULL
    AND NOT EXISTS (FROM approved a WHERE a.name = c.name AND a.host = m.host)
