-- uses: ingest_installed, publications
WITH built AS (
    SELECT i.host, i.name, i.version, p.run_id, p.pos, p.built_as, p.started_at
    FROM ingest_installed i
    LEFT JOIN publications p ON p.name = i.name AND p.version = i.version AND p.started_at <= i.captured_at
    WHERE i.name IN (SELECT name FROM packages)
    QUALIFY row_number() OVER (PARTITION BY i.host, i.name ORDER BY p.run_id DESC, p.pos DESC) = 1
), pinned AS (
    SELECT b.* EXCLUDE (started_at), CASE WHEN j.op <> 'remove' THEN j.pinned_rev END AS pinned_rev
    FROM built b LEFT JOIN catalog_journal j ON j.name = b.built_as AND j.committed_at <= b.started_at
    QUALIFY row_number() OVER (PARTITION BY b.host, b.name ORDER BY j.seq DESC) = 1
)
SELECT *, CASE WHEN run_id IS NULL THEN 'no_build' WHEN pinned_rev IS NULL THEN 'no_pin' ELSE 'traced' END AS status
FROM pinned
