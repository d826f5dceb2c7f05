-- uses: ingest_trees
WITH located AS (
    SELECT p.*, regexp_replace(pkgbuild_path, '[^/]*$', '') AS folder,
        CASE WHEN pinned_rev IS NULL THEN 'no_pin'
            WHEN t.path IS NULL THEN 'recipe_missing'
            ELSE 'exported' END AS status
    FROM packages p LEFT JOIN ingest_trees t ON t.git_url = p.git_url AND t.rev = pinned_rev AND t.path = pkgbuild_path
)
SELECT name, pinned_rev, status, nullif(count(path), 0) AS n_files, sum(size_bytes)::BIGINT AS n_bytes,
    sha256(string_agg(digest || ' ' || path[length(folder) + 1:] || chr(10), '' ORDER BY path)) AS fingerprint
FROM located p
LEFT JOIN ingest_trees t
    ON t.git_url = p.git_url AND t.rev = pinned_rev AND status = 'exported' AND starts_with(path, folder)
GROUP BY name, pinned_rev, status
