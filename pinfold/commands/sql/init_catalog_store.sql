-- uses: ingest_built
SELECT unnest(['catalog', 'journal']) AS store, name, git_url, pkgbuild_path, pinned_rev, NULL::VARCHAR AS version
FROM packages
UNION ALL
SELECT 'index', name, NULL, NULL, NULL, version FROM ingest_built
