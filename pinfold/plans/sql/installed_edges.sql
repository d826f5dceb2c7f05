-- uses: ingest_installed, ingest_depends
-- Per host, the requirements between two different installed packages.
SELECT a.host, d.name, d.requirement
FROM ingest_installed a
JOIN ingest_depends d ON d.name = a.name
JOIN ingest_installed b ON b.host = a.host AND b.name = d.requirement
WHERE d.name <> d.requirement
