-- uses: listing_entries, ingest_built, ingest_installed
WITH offers AS (
    SELECT name, repository, arg_max(version, line_no) AS other_version
    FROM listing_entries SEMI JOIN packages USING (name)
    WHERE repository <> 'local'
    GROUP BY name, repository
)
SELECT o.*, b.version AS built_version,
    CASE WHEN b.version = o.other_version THEN 0
        ELSE (SELECT count(*) FROM ingest_installed i WHERE i.name = o.name AND i.version = o.other_version)
        END AS n_hosts_on_other
FROM offers o LEFT JOIN ingest_built b ON b.name = o.name
