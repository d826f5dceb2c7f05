-- uses: build_packages, publish_builds, ingest_installed
WITH targets AS (
    SELECT name, bool_or(may_install) AS is_cleared, bool_or(may_install AND forced) AS is_forced
    FROM build_packages JOIN requests USING (seq)
    GROUP BY name
)
SELECT t.host, t.name, b.version, i.version AS installed_version,
    CASE WHEN NOT t.is_cleared THEN 'blocked'
        WHEN b.version IS NULL THEN 'unavailable'
        WHEN i.version IS NULL THEN 'install'
        WHEN i.version <> b.version THEN 'replace'
        WHEN t.is_forced THEN 'reinstall'
        ELSE 'skip' END AS action
FROM (SELECT *, unnest((SELECT list(host) FROM fleet_hosts)) AS host FROM targets) t
LEFT JOIN publish_builds b ON b.name = t.name
LEFT JOIN ingest_installed i ON i.host = t.host AND i.name = t.name
