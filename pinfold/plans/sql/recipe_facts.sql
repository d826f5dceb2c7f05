-- uses: extract_recipe_meta
-- What the plain text of each recipe says about its name and version.
WITH wide AS (
    SELECT git_url, rev, path,
        max(raw) FILTER (variable = 'pkgbase') IS NOT NULL AS is_split,
        max(raw) FILTER (variable = 'epoch') IS NOT NULL AS has_epoch,
        max(literal) FILTER (variable = 'pkgname') AS pkgname,
        max(literal) FILTER (variable = 'pkgver') AS pkgver,
        max(literal) FILTER (variable = 'pkgrel') AS pkgrel,
        max(literal) FILTER (variable = 'epoch') AS epoch
    FROM extract_recipe_meta
    GROUP BY git_url, rev, path
)
SELECT git_url, rev, path, is_split, pkgname,
    CASE WHEN has_epoch THEN epoch || ':' ELSE '' END || pkgver || '-' || pkgrel AS static_version
FROM wide
