-- uses: ingest_built, ingest_installed
SELECT p.host, p.name, i.version AS installed_version, b.version AS built_version,
    CASE WHEN b.version IS NULL THEN 'unavailable'
        WHEN i.version IS NULL THEN 'install'
        WHEN i.version <> b.version THEN 'replace'
        ELSE 'skip' END AS action
FROM (SELECT *, unnest((SELECT list(host) FROM fleet_hosts)) AS host FROM packages) p
LEFT JOIN ingest_built b ON b.name = p.name
LEFT JOIN ingest_installed i ON i.host = p.host AND i.name = p.name
