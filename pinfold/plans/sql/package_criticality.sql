-- uses: ingest_depends
WITH RECURSIVE edges AS (
    SELECT name, requirement, count(*) OVER (PARTITION BY name) AS degree FROM ingest_depends WHERE name <> requirement
), nodes AS (
    SELECT name, count(*) OVER () AS n, name NOT IN (SELECT name FROM edges) AS is_end
    FROM (SELECT name FROM edges UNION SELECT requirement FROM edges)
), scores AS (
    SELECT name, n, is_end, 1 / n::DOUBLE AS score, 0 AS iteration FROM nodes
    UNION ALL
    SELECT s.name, s.n, s.is_end,
        0.15::DOUBLE / s.n
            + 0.85::DOUBLE * (coalesce(r.received, 0) + sum(CASE WHEN s.is_end THEN s.score ELSE 0 END) OVER () / s.n),
        s.iteration + 1
    FROM scores s
    LEFT JOIN (
        SELECT requirement, sum(score / degree) AS received FROM scores JOIN edges USING (name) GROUP BY requirement
    ) r ON r.requirement = s.name
    WHERE s.iteration < 20
)
SELECT name, score, (SELECT count(*) FROM edges e WHERE e.requirement = s.name) AS n_dependents
FROM scores s
WHERE iteration = 20
