WITH last AS (
    FROM catalog_journal
    WHERE pushed_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY seq DESC) = 1
)
SELECT name, git_url, pkgbuild_path, pinned_rev, seq AS last_seq FROM last WHERE op <> 'remove'
UNION ALL
SELECT name, git_url, pkgbuild_path, pinned_rev, NULL FROM packages ANTI JOIN last USING (name)
