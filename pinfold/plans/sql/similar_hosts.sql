-- uses: ingest_installed
WITH sized AS (
    SELECT host, name, count(*) OVER (PARTITION BY host) AS size FROM ingest_installed
)
SELECT a.host AS host_a, b.host AS host_b, count(*) AS n_shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.name = b.name AND a.host < b.host
GROUP BY a.host, b.host, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
