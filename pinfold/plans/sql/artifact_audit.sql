-- uses: package_paths, ingest_built
SELECT name, b.version AS built_version,
    count(f.path) FILTER (f.version = b.version) AS n_current,
    count(f.path) FILTER (f.version IS DISTINCT FROM b.version) AS n_surplus,
    coalesce(sum(f.size_bytes) FILTER (f.version IS DISTINCT FROM b.version), 0)::BIGINT AS surplus_bytes,
    CASE WHEN b.version IS NULL THEN 'unlisted'
        WHEN bool_or(f.version = b.version AND f.is_archive) THEN 'ok'
        ELSE 'missing' END AS status
FROM (FROM artifacts JOIN package_paths USING (path)) f
FULL JOIN ingest_built b USING (name)
GROUP BY name, b.version
