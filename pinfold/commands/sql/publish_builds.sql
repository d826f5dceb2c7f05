-- uses: publications, ingest_built
WITH last AS (
    FROM publications QUALIFY row_number() OVER (PARTITION BY name ORDER BY run_id DESC, pos DESC, place DESC) = 1
)
SELECT name, coalesce(p.version, b.version) AS version,
    CASE WHEN p.version IS NOT NULL THEN b.version END AS replaced_version, p.run_id
FROM last p FULL JOIN ingest_built b USING (name)
