-- uses: removal_names, ingest_built, package_paths
WITH made AS (
    SELECT name, unnest(arg_max(outputs, probe_id)) AS path
    FROM recipe_probes SEMI JOIN removal_names USING (name) SEMI JOIN ingest_built USING (name)
    WHERE len(outputs) > 0
    GROUP BY name
)
SELECT DISTINCT m.name, a.path, a.size_bytes
FROM made m
JOIN package_paths o ON o.path = m.path
JOIN package_paths s ON s.stem = o.stem AND s.tail = o.tail
JOIN artifacts a ON a.path = s.path
