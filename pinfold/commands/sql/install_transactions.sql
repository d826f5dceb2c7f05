-- uses: ingest_built, ingest_installed, ingest_depends, listing_entries
WITH RECURSIVE named AS (
    SELECT call_id, argument AS name, bool_or(forced) AS is_forced FROM requests WHERE kind = 'install' GROUP BY ALL
), targets AS MATERIALIZED (
    SELECT t.host, t.call_id, t.name, b.version IS NOT NULL AS is_built
    FROM (SELECT *, unnest((SELECT list(host) FROM fleet_hosts)) AS host FROM named) t
    LEFT JOIN ingest_built b ON b.name = t.name
    LEFT JOIN ingest_installed i ON i.host = t.host AND i.name = t.name
    WHERE is_forced OR (i.version = b.version) IS NOT TRUE
), pulled AS (
    SELECT host, call_id, name FROM targets WHERE is_built
    UNION
    SELECT p.host, p.call_id, d.requirement
    FROM pulled p JOIN ingest_depends d ON d.name = p.name
    WHERE NOT EXISTS (FROM ingest_installed i WHERE i.host = p.host AND i.name = d.requirement)
), picked AS (
    FROM listing_entries
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY repository = 'local' DESC, line_no DESC) = 1
), members AS MATERIALIZED (
    SELECT host, call_id, name, if(is_built IS NULL, 'requirement', 'target') AS role,
        if(NOT is_built, NULL, repository) AS repository, if(NOT is_built, NULL, version) AS version
    FROM targets FULL JOIN pulled USING (host, call_id, name) LEFT JOIN picked USING (name)
), inside AS MATERIALIZED (
    SELECT m.host, m.call_id, m.name, d.requirement
    FROM members m JOIN ingest_depends d ON d.name = m.name
    JOIN members o ON o.host = m.host AND o.call_id = m.call_id AND o.name = d.requirement
), reaches AS (
    FROM inside
    UNION
    SELECT r.host, r.call_id, r.name, e.requirement
    FROM reaches r JOIN inside e ON e.host = r.host AND e.call_id = r.call_id AND e.name = r.requirement
), weighted AS MATERIALIZED (
    SELECT e.*, (back.name IS NULL)::INTEGER AS rise
    FROM inside e LEFT JOIN reaches back
        ON back.host = e.host AND back.call_id = e.call_id AND back.name = e.requirement AND back.requirement = e.name
), heights AS (
    SELECT host, call_id, name, 0 AS height FROM members
    UNION
    SELECT e.host, e.call_id, e.name, h.height + e.rise
    FROM heights h JOIN weighted e ON e.host = h.host AND e.call_id = h.call_id AND e.requirement = h.name
)
SELECT *, min(name) FILTER (version IS NULL) OVER (PARTITION BY host, call_id) AS blocked_by
FROM members
JOIN (SELECT host, call_id, name, max(height) AS wave FROM heights GROUP BY ALL) USING (host, call_id, name)
