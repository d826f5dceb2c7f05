SELECT run_id, command, count(*) AS n, count(*) FILTER (exit_code = 0) AS n_ok,
    coalesce(list(name ORDER BY pos) FILTER (exit_code <> 0), []) AS failed,
    CASE WHEN n_ok = n THEN 'all' WHEN n_ok = 0 THEN 'none' ELSE 'partial' END AS verdict,
    CASE command WHEN 'build' THEN n_ok = n WHEN 'upgrade' THEN n_ok > 0 ELSE false END AS may_install
FROM (SELECT DISTINCT run_id, pos, command, name, exit_code FROM run_results)
GROUP BY run_id, command
