-- uses: build_steps
SELECT r.seq, r.argument AS name, count(s.run_id) AS n_attempts, min(s.started_at) FILTER (NOT s.failed) AS built_at,
    CASE WHEN built_at IS NOT NULL THEN 'built' WHEN n_attempts > 0 THEN 'failed' ELSE 'missed' END AS status
FROM requests r
LEFT JOIN build_steps s
    ON s.name = r.argument AND s.started_at BETWEEN r.requested_at AND r.requested_at + INTERVAL 24 HOURS
WHERE r.kind IN ('recipe', 'vcs') AND r.approved
GROUP BY r.seq, r.argument
