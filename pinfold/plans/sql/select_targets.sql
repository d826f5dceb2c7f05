SELECT r.kind, r.argument AS name, count(*) AS n_requests, p.name IS NOT NULL AS found, p.git_url, p.pkgbuild_path,
    CASE WHEN NOT contains(p.pkgbuild_path, '/') THEN '.'
        ELSE regexp_replace(p.pkgbuild_path, '/[^/]*$', '') END AS recipe_dir
FROM requests r
LEFT JOIN packages p ON p.name = r.argument
WHERE r.kind IN ('build', 'install', 'remove')
GROUP BY r.kind, r.argument, p.name, p.git_url, p.pkgbuild_path
