-- uses: replicate_catalog
SELECT coalesce(a.name, b.name) AS name,
    CASE WHEN b.name IS NULL THEN 'add' WHEN a.name IS NULL THEN 'remove' ELSE 'update' END AS op,
    a.git_url, a.pkgbuild_path, a.pinned_rev
FROM packages b FULL JOIN replicate_catalog a ON a.name = b.name
WHERE a.name IS NULL OR b.name IS NULL OR a.git_url IS DISTINCT FROM b.git_url
    OR a.pkgbuild_path IS DISTINCT FROM b.pkgbuild_path OR a.pinned_rev IS DISTINCT FROM b.pinned_rev
