-- uses: add_packages
SELECT name, added_by AS seq, git_url, pkgbuild_path, pinned_rev FROM add_packages WHERE added_by IS NOT NULL
