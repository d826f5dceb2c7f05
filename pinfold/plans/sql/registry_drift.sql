-- uses: ingest_registry
SELECT name, git_url[length('https://registry.test/') + 1:-5] AS stored_base, g.pkgbase AS current_base,
    CASE WHEN g.status IS NULL THEN 'never_checked'
        WHEN g.status = 'malformed' THEN 'unknown'
        WHEN g.status = 'not_found' THEN 'gone'
        WHEN g.pkgbase <> stored_base THEN 'moved'
        ELSE 'same' END AS status
FROM packages LEFT JOIN ingest_registry g ON g.queried = name
WHERE starts_with(git_url, 'https://registry.test/') AND ends_with(git_url, '.git')
