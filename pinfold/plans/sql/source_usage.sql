SELECT git_url, count(name) AS n_packages, count(name) > 0 AS is_cloned, count(DISTINCT pinned_rev) AS n_pins
FROM (SELECT git_url FROM packages UNION SELECT git_url FROM head_fetches UNION SELECT git_url FROM tree_files)
LEFT JOIN packages USING (git_url)
GROUP BY git_url
