-- uses: admit_requests, resolve_requests
SELECT name, git_url, pkgbuild_path, pinned_rev, NULL::BIGINT AS added_by FROM packages
UNION ALL
SELECT name, git_url, pkgbuild_path, rev, seq
FROM resolve_requests
WHERE seq IN (SELECT seq FROM admit_requests WHERE status = 'added')
