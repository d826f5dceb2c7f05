SELECT name, git_url, pkgbuild_path, pinned_rev, row_number() OVER (ORDER BY name) AS ordinal
FROM packages
