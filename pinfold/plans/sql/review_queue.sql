-- uses: plan_updates, upstream_changes, review_lines, ingest_installed
WITH sized AS (
    SELECT name,
        (SELECT count(*) FROM upstream_changes c WHERE c.name = u.name) AS n_files,
        (SELECT coalesce(sum(n), 0) FROM review_lines l WHERE l.name = u.name AND side = 'added')::BIGINT
            AS lines_added,
        (SELECT coalesce(sum(n), 0) FROM review_lines l WHERE l.name = u.name AND side = 'removed')::BIGINT
            AS lines_removed,
        (SELECT count(*) FROM ingest_installed i WHERE i.name = u.name) AS n_hosts
    FROM plan_updates u
    WHERE action = 'pending'
)
SELECT *, row_number() OVER (ORDER BY n_hosts DESC, lines_added + lines_removed, name) AS priority FROM sized
