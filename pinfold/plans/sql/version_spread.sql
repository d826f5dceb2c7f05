-- uses: ingest_installed
SELECT name, count(*) AS n_hosts, count(DISTINCT version) AS n_versions,
    first(version ORDER BY alike DESC, version) AS top_version, max(alike) / count(*) AS top_share,
    count(*) FILTER (is_explicit) AS n_explicit
FROM (SELECT *, count(*) OVER (PARTITION BY name, version) AS alike FROM ingest_installed)
GROUP BY name
