-- uses: ingest_built, dump_contents
WITH standing AS (
    SELECT r.argument AS name, r.seq, r.kind, if(r.kind = 'install', b.version, NULL) AS wanted, r.requested_at
    FROM requests r LEFT JOIN ingest_built b ON b.name = r.argument
    WHERE r.kind = 'remove' OR r.kind = 'install' AND b.name IS NOT NULL
    QUALIFY r.seq = max(r.seq) OVER (PARTITION BY r.argument)
), judged AS (
    SELECT o.*, d.captured_at,
        d.captured_at IS NOT NULL AND c.version IS NOT DISTINCT FROM o.wanted AS fulfils
    FROM (SELECT *, unnest((SELECT list(host) FROM fleet_hosts)) AS host FROM standing) o
    LEFT JOIN (SELECT DISTINCT host, captured_at FROM inventory_lines) d
        ON d.host = o.host AND d.captured_at >= o.requested_at
    LEFT JOIN dump_contents c ON c.host = o.host AND c.captured_at = d.captured_at AND c.name = o.name
)
SELECT host, name, seq, kind, wanted, min(captured_at) FILTER (fulfils) AS confirmed_at,
    CASE WHEN count(captured_at) = 0 THEN 'unreported'
        WHEN NOT bool_or(fulfils) THEN 'open'
        WHEN NOT arg_max(fulfils, captured_at) THEN 'undone'
        ELSE 'confirmed' END AS status
FROM judged
GROUP BY host, name, seq, kind, wanted
