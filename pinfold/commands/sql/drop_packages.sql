-- uses: removal_names, ingest_built
SELECT 'catalog' AS store, name, pinned_rev, NULL::VARCHAR AS version FROM packages ANTI JOIN removal_names USING (name)
UNION ALL
SELECT 'index', name, NULL, version FROM ingest_built ANTI JOIN removal_names USING (name)
