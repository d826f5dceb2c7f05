-- uses: plan_updates
SELECT name, git_url, pkgbuild_path, CASE WHEN action = 'recipe_update' THEN target ELSE pinned_rev END AS pinned_rev
FROM packages JOIN plan_updates USING (name)
