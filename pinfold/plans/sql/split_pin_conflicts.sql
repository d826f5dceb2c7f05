-- uses: file_texts
SELECT p.git_url, p.pkgbuild_path, list(p.name ORDER BY p.name) AS names,
    count(DISTINCT p.pinned_rev) AS n_pins, count(DISTINCT t.content) AS n_recipe_texts
FROM packages p
LEFT JOIN file_texts t ON t.git_url = p.git_url AND t.rev = p.pinned_rev AND t.path = p.pkgbuild_path
GROUP BY p.git_url, p.pkgbuild_path
HAVING n_pins > 1
