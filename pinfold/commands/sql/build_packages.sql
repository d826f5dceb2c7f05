-- uses: plan_builds
WITH planned AS (
    SELECT r.seq, r.call_id, r.argument AS name, r.requested_at,
        CASE WHEN b.name IS NULL THEN 'not_found' WHEN r.forced THEN 'forced' ELSE b.action END AS action
    FROM requests r LEFT JOIN plan_builds b ON b.name = r.argument
    WHERE r.kind = 'build'
), outcomes AS (
    SELECT p.seq, p.call_id, p.name, p.action,
        CASE WHEN p.action = 'not_found' THEN 'failed'
            WHEN p.action = 'up_to_date' THEN 'skipped'
            WHEN s.exit_code IS NULL THEN 'waiting'
            WHEN s.exit_code = 0 THEN 'built'
            ELSE 'failed' END AS outcome,
        CASE WHEN p.action NOT IN ('not_found', 'up_to_date') THEN s.run_id END AS run_id
    FROM planned p
    LEFT JOIN run_results s ON s.name = p.name AND s.command = 'build' AND s.started_at >= p.requested_at
    QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY s.run_id DESC, s.pos DESC) = 1
)
SELECT *, bool_and(outcome IN ('built', 'skipped')) OVER (PARTITION BY call_id) AS may_install FROM outcomes
