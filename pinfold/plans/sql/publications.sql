-- uses: build_steps, package_paths
-- Every well-formed file of a successful build.
SELECT p.name, p.version, f.run_id, f.pos, f.place, f.built_as, f.started_at
FROM (
    SELECT run_id, pos, name AS built_as, started_at, unnest(files) AS path, generate_subscripts(files, 1) AS place
    FROM build_steps
    WHERE NOT failed
) f
JOIN package_paths p USING (path)
