-- uses: ingest_installed, listing_entries, ingest_built
SELECT host, name, version,
    CASE WHEN op = 'remove' THEN 'removed'
        WHEN op IS NOT NULL THEN 'journal_only'
        WHEN name IN (SELECT name FROM ingest_built) THEN 'built_only'
        ELSE 'foreign' END AS reason
FROM ingest_installed
LEFT JOIN (SELECT name, arg_max(op, seq) AS op FROM catalog_journal GROUP BY name) USING (name)
WHERE name NOT IN (SELECT name FROM packages UNION SELECT name FROM listing_entries WHERE repository <> 'local')
