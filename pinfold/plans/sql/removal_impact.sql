-- uses: removal_names, ingest_installed, installed_edges
-- A remaining package stays if it is reached from one that is explicit, unrequired or on a cycle.
WITH RECURSIVE broken AS (
    SELECT host, name FROM ingest_installed SEMI JOIN removal_names USING (name)
    UNION
    SELECT e.host, e.name FROM broken b JOIN installed_edges e ON e.host = b.host AND e.requirement = b.name
), remaining AS (
    FROM ingest_installed ANTI JOIN broken USING (host, name)
), reaches AS (
    SELECT host, name, requirement FROM installed_edges SEMI JOIN remaining USING (host, name)
    UNION
    SELECT r.host, r.name, e.requirement
    FROM reaches r JOIN installed_edges e ON e.host = r.host AND e.name = r.requirement
), anchors AS (
    SELECT host, name
    FROM remaining r
    WHERE is_explicit OR NOT EXISTS (FROM installed_edges e WHERE e.host = r.host AND e.requirement = r.name)
    UNION
    SELECT host, name FROM reaches WHERE name = requirement
), staying AS (
    FROM anchors UNION SELECT host, requirement FROM reaches SEMI JOIN anchors USING (host, name)
)
SELECT host, name, CASE WHEN name IN (FROM removal_names) THEN 'target' ELSE 'dependent' END AS reason FROM broken
UNION ALL
SELECT host, name, 'orphan' FROM remaining ANTI JOIN staying USING (host, name)
