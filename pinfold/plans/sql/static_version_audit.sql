-- uses: recipe_facts, observed_versions
SELECT o.name, o.rev, o.observed, f.static_version,
    CASE WHEN f.static_version IS NULL THEN 'not_static'
        WHEN f.static_version = o.observed THEN 'agrees'
        ELSE 'differs' END AS verdict
FROM observed_versions o
JOIN packages p ON p.name = o.name
LEFT JOIN recipe_facts f ON f.git_url = p.git_url AND f.rev = o.rev AND f.path = p.pkgbuild_path
WHERE NOT regexp_matches(o.name, '-(bzr|git|hg|svn)$')
