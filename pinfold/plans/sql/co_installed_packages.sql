-- uses: ingest_installed
WITH choices AS (
    SELECT host, name, count(*) OVER (PARTITION BY name) AS n
    FROM ingest_installed
    WHERE is_explicit AND name IN (SELECT name FROM packages) AND host NOT IN (SELECT host FROM fleet_hosts)
)
SELECT a.name AS name_a, b.name AS name_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT host) FROM choices) / (a.n * b.n) AS lift
FROM choices a JOIN choices b ON a.host = b.host AND a.name < b.name
GROUP BY a.name, b.name, a.n, b.n
HAVING count(*) >= 3
