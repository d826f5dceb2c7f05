WITH staged AS (
    SELECT name, git_url, pkgbuild_path, pinned_rev FROM packages
    UNION ALL
    SELECT name, git_url, pkgbuild_path, pinned_rev
    FROM (SELECT DISTINCT * FROM catalog_journal)
    WHERE op = 'add' AND pushed_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
), checked AS (
    SELECT s.*,
        EXISTS (FROM tree_files t WHERE t.git_url = s.git_url AND t.rev = s.pinned_rev) AS has_rev,
        EXISTS (
            FROM tree_files t WHERE t.git_url = s.git_url AND t.rev = s.pinned_rev AND t.path = s.pkgbuild_path
        ) AS has_file,
        count(*) OVER (PARTITION BY name) AS copies
    FROM staged s
), broken AS (
    SELECT name, unnest([
        CASE WHEN copies > 1 THEN 'duplicate_name' END,
        CASE WHEN git_url IS NULL THEN 'null_git_url' END,
        CASE WHEN pkgbuild_path IS NULL THEN 'null_pkgbuild_path' END,
        CASE WHEN pinned_rev IS NULL THEN 'null_pinned_rev' END,
        CASE WHEN git_url IS NOT NULL AND pinned_rev IS NOT NULL AND NOT has_rev THEN 'unknown_pin' END,
        CASE WHEN has_rev AND pkgbuild_path IS NOT NULL AND NOT has_file THEN 'recipe_missing' END
    ]) AS rule
    FROM checked
)
SELECT name, rule, count(*) AS n FROM broken WHERE rule IS NOT NULL GROUP BY name, rule
