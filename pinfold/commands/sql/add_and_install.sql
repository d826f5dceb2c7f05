-- uses: add_packages, observed_versions, recipe_facts, ingest_built, publish_builds, ingest_installed
WITH outcomes AS (
    SELECT p.name, r.call_id,
        CASE WHEN b.version = coalesce(
                o.observed, CASE WHEN NOT regexp_matches(p.name, '-(bzr|git|hg|svn)$') THEN f.static_version END
            ) THEN 'up_to_date'
            WHEN s.exit_code IS NULL THEN 'waiting'
            WHEN s.exit_code = 0 THEN 'built'
            ELSE 'failed' END AS outcome
    FROM add_packages p
    JOIN requests r ON r.seq = p.added_by
    LEFT JOIN observed_versions o ON o.name = p.name AND o.rev = p.pinned_rev
    LEFT JOIN recipe_facts f ON f.git_url = p.git_url AND f.rev = p.pinned_rev AND f.path = p.pkgbuild_path
    LEFT JOIN ingest_built b ON b.name = p.name
    LEFT JOIN run_results s ON s.name = p.name AND s.command = 'build' AND s.started_at >= r.requested_at
    QUALIFY row_number() OVER (PARTITION BY p.name ORDER BY s.run_id DESC, s.pos DESC) = 1
), gated AS (
    SELECT *, bool_and(outcome IN ('up_to_date', 'built')) OVER (PARTITION BY call_id) AS is_cleared FROM outcomes
)
SELECT g.host, g.name, g.call_id, g.outcome, b.version, i.version AS installed_version,
    CASE WHEN NOT g.is_cleared THEN 'blocked'
        WHEN b.version IS NULL THEN 'unavailable'
        WHEN i.version IS NULL THEN 'install'
        WHEN i.version <> b.version THEN 'replace'
        ELSE 'skip' END AS action
FROM (SELECT *, unnest((SELECT list(host) FROM fleet_hosts)) AS host FROM gated) g
LEFT JOIN publish_builds b ON b.name = g.name
LEFT JOIN ingest_installed i ON i.host = g.host AND i.name = g.name
