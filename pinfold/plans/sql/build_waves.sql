-- uses: ingest_depends
WITH RECURSIVE inside AS (
    FROM ingest_depends WHERE name IN (SELECT name FROM packages) AND requirement IN (SELECT name FROM packages)
), reaches AS (
    SELECT name, name AS other FROM packages
    UNION
    SELECT r.name, e.requirement FROM reaches r JOIN inside e ON e.name = r.other
), grouped AS (
    SELECT a.name, min(a.other) AS group_id
    FROM reaches a JOIN reaches b ON b.name = a.other AND b.other = a.name
    GROUP BY a.name
), needs AS (
    SELECT DISTINCT a.group_id, b.group_id AS needed
    FROM inside e JOIN grouped a ON a.name = e.name JOIN grouped b ON b.name = e.requirement
    WHERE a.group_id <> b.group_id
), heights AS (
    SELECT group_id, 0 AS height FROM grouped
    UNION
    SELECT n.group_id, h.height + 1 FROM heights h JOIN needs n ON n.needed = h.group_id
)
SELECT name, group_id, max(height) AS wave FROM grouped JOIN heights USING (group_id) GROUP BY name, group_id
