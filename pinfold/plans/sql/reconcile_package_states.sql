-- uses: plan_builds, comparable_packages, upstream_changes, ingest_installed
WITH counted AS (
    SELECT b.*,
        CASE WHEN name IN (SELECT name FROM comparable_packages)
            THEN (SELECT count(*) FROM upstream_changes c WHERE c.name = b.name) END AS n_changed_files,
        (SELECT count(*) FROM ingest_installed i WHERE i.name = b.name) AS n_hosts,
        (SELECT count(*) FROM ingest_installed i WHERE i.name = b.name AND i.version = b.built_version)
            AS n_hosts_current
    FROM plan_builds b
)
SELECT name, n_changed_files, wanted, built_version, n_hosts, n_hosts_current,
    CASE WHEN n_changed_files > 0 THEN 'approval'
        WHEN action IN ('unbuilt', 'stale') THEN 'build'
        WHEN n_hosts_current < n_hosts THEN 'install'
        WHEN n_changed_files IS NULL OR wanted IS NULL THEN 'unknown'
        ELSE 'none' END AS lagging
FROM counted
