-- uses: normalize_requests, ingest_registry, ingest_heads, recipe_facts
WITH addressed AS (
    SELECT n.*, g.status,
        CASE WHEN n.is_aur THEN 'https://registry.test/' || g.pkgbase || '.git' ELSE n.source END AS git_url
    FROM normalize_requests n
    LEFT JOIN ingest_registry g ON g.queried = n.source
), judged AS (
    SELECT a.*, h.head_rev AS rev, f.pkgname,
        CASE WHEN a.is_aur AND a.status = 'not_found' THEN 'not_found'
            WHEN a.is_aur AND a.status IS DISTINCT FROM 'ok' THEN 'registry_error'
            WHEN f.path IS NULL THEN 'recipe_missing'
            WHEN a.is_aur OR a.name_hint IS NOT NULL THEN NULL
            WHEN f.is_split THEN 'split_needs_hint'
            WHEN f.pkgname IS NULL THEN 'name_unknown' END AS error
    FROM addressed a
    LEFT JOIN ingest_heads h ON h.git_url = a.git_url
    LEFT JOIN recipe_facts f ON f.git_url = a.git_url AND f.rev = h.head_rev AND f.path = a.pkgbuild_path
)
SELECT seq,
    lower(CASE WHEN is_aur AND status = 'ok' THEN source
        WHEN error IS NULL THEN coalesce(name_hint, pkgname) END) AS name,
    git_url, pkgbuild_path, rev, error
FROM judged
