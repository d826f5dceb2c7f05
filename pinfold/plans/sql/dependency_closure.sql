-- uses: requirement_distances
SELECT name, requirement, depth, requirement IN (SELECT name FROM packages) AS approved
FROM requirement_distances SEMI JOIN packages USING (name)
WHERE name <> requirement
