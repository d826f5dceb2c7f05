-- uses: ingest_built, ingest_installed
WITH targets AS (
    SELECT argument AS name, bool_or(forced) AS is_forced FROM requests WHERE kind = 'install' GROUP BY argument
)
SELECT t.host, t.name, i.version AS version_before,
    CASE WHEN b.version IS NULL THEN 'unavailable'
        WHEN i.version IS NULL THEN 'install'
        WHEN i.version <> b.version THEN 'replace'
        WHEN t.is_forced THEN 'reinstall'
        ELSE 'skip' END AS action,
    coalesce(b.version, i.version) AS version_after
FROM (SELECT *, unnest((SELECT list(host) FROM fleet_hosts)) AS host FROM targets) t
LEFT JOIN ingest_built b ON b.name = t.name
LEFT JOIN ingest_installed i ON i.host = t.host AND i.name = t.name
