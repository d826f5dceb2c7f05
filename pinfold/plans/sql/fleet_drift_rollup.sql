-- uses: plan_installs
SELECT CASE WHEN grouping(host) = 0 THEN 'host' WHEN grouping(site) = 0 THEN 'site' ELSE 'fleet' END AS scope,
    coalesce(host, site, 'all') AS label,
    count(DISTINCT host) AS n_hosts,
    count(*) FILTER (action = 'unavailable') AS n_unavailable,
    count(*) FILTER (action = 'install') AS n_install,
    count(*) FILTER (action = 'replace') AS n_replace,
    count(*) FILTER (action = 'skip') AS n_skip,
    n_replace / nullif(n_replace + n_skip, 0) AS drift
FROM (SELECT host, coalesce(site, '') AS site FROM fleet_hosts) LEFT JOIN plan_installs USING (host)
GROUP BY ROLLUP (site, host)
