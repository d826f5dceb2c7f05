-- uses: artifacts_to_purge, package_paths, ingest_built, ingest_installed, removal_names
SELECT f.name, count(DISTINCT f.path) AS n_files, bool_or(f.version = b.version) AS loses_current,
    min(p.name) AS removed_with, (SELECT count(*) FROM ingest_installed i WHERE i.name = f.name) AS n_hosts
FROM artifacts_to_purge p
JOIN package_paths f ON f.path = p.path
JOIN ingest_built b ON b.name = f.name
WHERE f.name NOT IN (SELECT name FROM removal_names)
GROUP BY f.name
