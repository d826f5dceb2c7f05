-- uses: install_packages, ingest_depends, ingest_installed, ingest_built, listing_entries
WITH RECURSIVE pulled(host, name, depth) USING KEY (host, name) AS (
    SELECT host, name, 0 FROM install_packages WHERE action IN ('install', 'replace', 'reinstall')
    UNION ALL
    SELECT DISTINCT p.host, d.requirement, p.depth + 1
    FROM pulled p JOIN ingest_depends d ON d.name = p.name
    WHERE NOT EXISTS (FROM recurring.pulled known WHERE known.host = p.host AND known.name = d.requirement)
        AND NOT EXISTS (FROM ingest_installed i WHERE i.host = p.host AND i.name = d.requirement)
)
SELECT host, name, depth,
    CASE WHEN name IN (SELECT name FROM ingest_built) THEN 'local'
        WHEN name IN (SELECT name FROM listing_entries) THEN 'other_repository'
        ELSE 'unlisted' END AS supply
FROM pulled
WHERE depth > 0
