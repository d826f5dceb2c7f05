-- uses: dump_contents
WITH steps AS (
    SELECT host, captured_at, lag(captured_at) OVER (PARTITION BY host ORDER BY captured_at) AS previous_at
    FROM (SELECT DISTINCT host, captured_at FROM inventory_lines)
    QUALIFY previous_at IS NOT NULL
), earlier AS (
    SELECT s.*, d.name, d.version AS old_version
    FROM steps s JOIN dump_contents d ON d.host = s.host AND d.captured_at = s.previous_at
), later AS (
    SELECT s.*, d.name, d.version AS new_version
    FROM steps s JOIN dump_contents d ON d.host = s.host AND d.captured_at = s.captured_at
)
SELECT host, captured_at, name, previous_at,
    CASE WHEN old_version IS NULL THEN 'installed'
        WHEN new_version IS NULL THEN 'uninstalled'
        ELSE 'changed' END AS change,
    old_version, new_version
FROM earlier FULL JOIN later USING (host, captured_at, previous_at, name)
WHERE old_version IS DISTINCT FROM new_version
