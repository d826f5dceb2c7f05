-- uses: build_packages, plan_updates, plan_upgrade
WITH deciding AS (
    SELECT max(r.seq) AS seq, g.action
    FROM plan_upgrade g JOIN plan_updates u USING (name)
    JOIN requests r ON r.argument = name AND r.kind || '_update' = u.action AND r.offered = u.target
    WHERE r.approved IS NOT NULL
    GROUP BY name, g.action
), items AS (
    SELECT call_id, 'build' AS command, seq, name, outcome FROM build_packages
    UNION ALL
    SELECT call_id, 'upgrade', seq, argument, if(action = 'build', 'waiting', action)
    FROM requests LEFT JOIN deciding USING (seq)
    WHERE kind IN ('recipe', 'vcs')
)
SELECT call_id, command, count(outcome) AS n_items,
    count(*) FILTER (outcome NOT IN ('waiting', 'failed')) AS n_done,
    count(*) FILTER (outcome = 'waiting') AS n_waiting,
    coalesce(list(name ORDER BY seq) FILTER (outcome = 'failed'), []) AS failed,
    CASE WHEN n_items = 0 THEN 'no_updates'
        WHEN n_waiting > 0 THEN 'waiting'
        WHEN n_done = n_items THEN 'all'
        WHEN n_done = 0 THEN 'none'
        ELSE 'partial' END AS verdict
FROM items
GROUP BY call_id, command
