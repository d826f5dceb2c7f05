-- uses: plan_updates
SELECT u.name, u.action AS update_kind, u.approved_at,
    CASE WHEN s.run_id IS NULL THEN 'build' WHEN s.exit_code = 0 THEN 'force_install' ELSE 'failed' END AS action,
    s.run_id, s.pos
FROM plan_updates u
LEFT JOIN run_results s ON s.name = u.name AND s.command = 'upgrade' AND s.started_at >= u.approved_at
WHERE u.action IN ('recipe_update', 'vcs_update')
QUALIFY row_number() OVER (PARTITION BY u.name ORDER BY s.run_id DESC, s.pos DESC) = 1
