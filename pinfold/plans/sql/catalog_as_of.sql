SELECT name, git_url, pkgbuild_path, pinned_rev, seq
FROM catalog_journal
WHERE committed_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY name ORDER BY seq DESC) = 1 AND op <> 'remove'
