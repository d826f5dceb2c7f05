-- uses: plan_updates, advance_pins
SELECT name, p.git_url, p.pkgbuild_path, p.pinned_rev AS previous_rev, a.pinned_rev, u.action
FROM packages p JOIN advance_pins a USING (name) JOIN plan_updates u USING (name)
