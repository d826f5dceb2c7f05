-- uses: ingest_depends
-- The fewest edges from each name to everything that it reaches, itself included if it is on a cycle.
WITH RECURSIVE walks(name, requirement, depth) USING KEY (name, requirement) AS (
    SELECT name, requirement, 1 FROM ingest_depends
    UNION ALL
    SELECT DISTINCT w.name, d.requirement, w.depth + 1
    FROM walks w JOIN ingest_depends d ON d.name = w.requirement
    WHERE NOT EXISTS (FROM recurring.walks known WHERE known.name = w.name AND known.requirement = d.requirement)
)
FROM walks
