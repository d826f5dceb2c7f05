-- The newest version that a builder found for each package and revision.
SELECT name, rev, arg_max(version, probe_id) AS observed
FROM recipe_probes
WHERE version <> ''
GROUP BY name, rev
