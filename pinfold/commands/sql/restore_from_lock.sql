-- uses: catalog_as_of, observed_versions, recipe_facts, package_paths
WITH wanted AS (
    SELECT c.name, c.pinned_rev,
        coalesce(o.observed, CASE WHEN NOT regexp_matches(c.name, '-(bzr|git|hg|svn)$') THEN f.static_version END)
            AS version,
        EXISTS (
            FROM tree_files t WHERE t.git_url = c.git_url AND t.rev = c.pinned_rev AND t.path = c.pkgbuild_path
        ) AS has_recipe
    FROM catalog_as_of c
    LEFT JOIN observed_versions o ON o.name = c.name AND o.rev = c.pinned_rev
    LEFT JOIN recipe_facts f ON f.git_url = c.git_url AND f.rev = c.pinned_rev AND f.path = c.pkgbuild_path
), archives AS (
    SELECT name, version, min(path) AS path
    FROM package_paths SEMI JOIN artifacts USING (path)
    WHERE is_archive
    GROUP BY name, version
)
SELECT name, pinned_rev, version, path,
    CASE WHEN path IS NOT NULL THEN 'install_stored' WHEN has_recipe THEN 'rebuild' ELSE 'unrecoverable' END AS action
FROM wanted LEFT JOIN archives USING (name, version)
