-- uses: admit_requests, build_packages, plan_updates, plan_upgrade, ingest_built, build_steps
WITH failed_steps AS (
    SELECT b.seq, b.run_id, max(s.pos) AS pos
    FROM build_packages b JOIN requests r USING (seq)
    JOIN build_steps s ON s.run_id = b.run_id AND s.name = b.name AND s.command = 'build'
        AND s.started_at >= r.requested_at
    WHERE b.outcome = 'failed'
    GROUP BY b.seq, b.run_id
    UNION ALL
    SELECT max(r.seq), g.run_id, g.pos
    FROM plan_upgrade g JOIN plan_updates u USING (name)
    JOIN requests r ON r.argument = name AND r.kind || '_update' = u.action AND r.offered = u.target
    WHERE r.approved IS NOT NULL AND g.action = 'failed'
    GROUP BY name, g.run_id, g.pos
)
SELECT seq, call_id, kind, argument,
    CASE WHEN kind = 'add' THEN if(a.status IN ('added', 'declined', 'pending'), NULL, a.status)
        WHEN f.run_id IS NOT NULL THEN 'build_failed'
        WHEN kind = 'install' THEN if(b.name IS NULL, 'unavailable', NULL)
        WHEN kind = 'remove' THEN if(b.name IS NULL AND p.name IS NULL, 'not_found', NULL)
        WHEN kind IN ('build', 'recipe', 'vcs') AND p.name IS NULL THEN 'not_found' END AS reason,
    f.run_id, f.pos, s.needs_key
FROM requests
LEFT JOIN admit_requests a USING (seq)
LEFT JOIN failed_steps f USING (seq)
LEFT JOIN build_steps s ON s.run_id = f.run_id AND s.pos = f.pos
LEFT JOIN packages p ON p.name = argument
LEFT JOIN ingest_built b ON b.name = argument
WHERE reason IS NOT NULL
