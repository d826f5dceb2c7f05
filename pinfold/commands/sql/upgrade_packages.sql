-- uses: plan_upgrade, publish_builds, ingest_installed
SELECT u.host, u.name, u.update_kind, u.action, i.version AS version_before,
    CASE WHEN u.action = 'force_install' THEN coalesce(b.version, i.version) ELSE i.version END AS version_after
FROM (SELECT *, unnest((SELECT list(host) FROM fleet_hosts)) AS host FROM plan_upgrade) u
LEFT JOIN publish_builds b ON b.name = u.name
LEFT JOIN ingest_installed i ON i.host = u.host AND i.name = u.name
