-- uses: requirement_distances
SELECT a.name, min(a.requirement) AS cycle_id, count(*) AS cycle_size
FROM requirement_distances a JOIN requirement_distances b ON b.name = a.requirement AND b.requirement = a.name
GROUP BY a.name
