-- uses: ingest_installed, ingest_depends, ingest_built
SELECT i.host, i.name, d.requirement,
    CASE WHEN d.requirement IN (SELECT name FROM ingest_built) THEN 'local'
        WHEN d.is_listed THEN 'other_repository'
        ELSE 'unlisted' END AS remedy
FROM ingest_installed i JOIN ingest_depends d ON d.name = i.name
WHERE NOT EXISTS (FROM ingest_installed o WHERE o.host = i.host AND o.name = d.requirement)
