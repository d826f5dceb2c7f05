-- uses: recipe_versions, ingest_built
SELECT name, v.version AS wanted, b.version AS built_version,
    CASE WHEN b.version IS NULL THEN 'unbuilt'
        WHEN v.version IS NULL THEN 'unknown_version'
        WHEN v.version = b.version THEN 'up_to_date'
        ELSE 'stale' END AS action
FROM recipe_versions v LEFT JOIN ingest_built b USING (name)
