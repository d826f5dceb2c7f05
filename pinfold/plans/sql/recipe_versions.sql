-- uses: recipe_facts, observed_versions
SELECT p.name, regexp_matches(p.name, '-(bzr|git|hg|svn)$') AS is_vcs,
    coalesce(o.observed, CASE WHEN NOT is_vcs THEN f.static_version END) AS version,
    CASE WHEN o.observed IS NOT NULL THEN 'observed' WHEN version IS NOT NULL THEN 'static' ELSE 'unknown' END AS basis
FROM packages p
LEFT JOIN observed_versions o ON o.name = p.name AND o.rev = p.pinned_rev
LEFT JOIN recipe_facts f ON f.git_url = p.git_url AND f.rev = p.pinned_rev AND f.path = p.pkgbuild_path
