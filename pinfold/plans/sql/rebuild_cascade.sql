-- uses: plan_updates, requirement_distances
SELECT name, depth AS distance, requirement AS cause
FROM (FROM requirement_distances UNION ALL SELECT name, name, 0 FROM packages) SEMI JOIN packages USING (name)
WHERE requirement IN (SELECT name FROM plan_updates WHERE action IN ('recipe_update', 'vcs_update'))
QUALIFY row_number() OVER (PARTITION BY name ORDER BY depth, requirement) = 1
