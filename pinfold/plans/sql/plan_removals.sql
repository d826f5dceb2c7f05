-- uses: removal_names, ingest_built, ingest_installed
SELECT r.name, b.name IS NOT NULL AS in_repo, p.name IS NOT NULL AS in_catalog,
    CASE WHEN in_repo OR in_catalog THEN 'removed' ELSE 'not_found' END AS status,
    (SELECT count(*) FROM ingest_installed i WHERE i.name = r.name) AS n_hosts
FROM removal_names r
LEFT JOIN ingest_built b ON b.name = r.name
LEFT JOIN packages p ON p.name = r.name
