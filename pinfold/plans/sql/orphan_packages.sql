-- uses: ingest_installed, installed_edges
WITH RECURSIVE needed AS (
    SELECT host, name FROM ingest_installed WHERE is_explicit
    UNION
    SELECT host, requirement FROM needed JOIN installed_edges USING (host, name)
)
SELECT host, name, version,
    NOT EXISTS (FROM installed_edges e WHERE e.host = i.host AND e.requirement = i.name) AS is_leaf
FROM ingest_installed i ANTI JOIN needed USING (host, name)
