-- uses: plan_removals, artifacts_to_purge
SELECT *, (SELECT count(*) FROM artifacts_to_purge a WHERE a.name = r.name) AS n_files FROM plan_removals r
