SELECT name, git_url, pkgbuild_path, pinned_rev, seq
FROM catalog_journal
QUALIFY row_number() OVER (PARTITION BY name ORDER BY seq DESC) = 1 AND op <> 'remove'
