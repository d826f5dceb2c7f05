WITH exported AS (
    SELECT DISTINCT git_url, rev FROM tree_files
), sightings AS (
    SELECT p.name, p.git_url, p.pinned_rev, regexp_replace(p.pkgbuild_path, '[^/]*$', '') AS folder, f.head_rev,
        min(f.fetched_at) AS first_seen
    FROM packages p
    JOIN head_fetches f ON f.git_url = p.git_url
    JOIN exported a ON a.git_url = p.git_url AND a.rev = p.pinned_rev
    JOIN exported b ON b.git_url = p.git_url AND b.rev = f.head_rev
    WHERE f.fetched_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
    GROUP BY ALL
), differing AS (
    SELECT s.name, s.head_rev, s.first_seen
    FROM sightings s JOIN tree_files t ON t.git_url = s.git_url
    WHERE t.rev IN (s.pinned_rev, s.head_rev) AND starts_with(t.path, s.folder)
    GROUP BY s.name, s.head_rev, s.first_seen, t.path
    HAVING max(t.content) FILTER (t.rev = s.pinned_rev) IS DISTINCT FROM max(t.content) FILTER (t.rev = s.head_rev)
)
SELECT name, head_rev, count(*) AS n_files, first_seen FROM differing GROUP BY name, head_rev, first_seen
