-- uses: build_steps
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY run_id DESC, pos DESC) = 1 AS is_last FROM build_steps
), mentions AS (
    SELECT DISTINCT run_id, pos, name, failed, is_last, started_at, upper(digits) AS key_id
    FROM (SELECT *, unnest(regexp_extract_all(log, 'unknown key ([0-9A-Fa-f]+)', 1)) AS digits FROM ranked)
    WHERE needs_key AND length(digits) = 16
)
SELECT key_id, count(*) AS n_steps, count(DISTINCT name) AS n_packages,
    count(*) FILTER (is_last AND failed) AS n_blocked, min(started_at) AS first_seen, max(started_at) AS last_seen
FROM mentions
GROUP BY key_id
