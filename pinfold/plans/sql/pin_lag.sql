WITH seen AS (
    SELECT p.name, p.git_url, max(f.fetch_id) AS seen_id
    FROM packages p LEFT JOIN head_fetches f ON f.git_url = p.git_url AND f.head_rev = p.pinned_rev
    GROUP BY p.name, p.git_url
), later AS (
    SELECT s.name, CASE WHEN s.seen_id IS NOT NULL THEN count(DISTINCT f.head_rev) END AS n_newer_revs,
        arg_min(f.fetched_at, f.fetch_id) AS behind_since
    FROM seen s LEFT JOIN head_fetches f ON f.git_url = s.git_url AND f.fetch_id > s.seen_id AND f.head_rev IS NOT NULL
    GROUP BY s.name, s.seen_id
)
SELECT name,
    CASE WHEN n_newer_revs IS NULL THEN 'unseen' WHEN n_newer_revs = 0 THEN 'current' ELSE 'behind' END AS status,
    n_newer_revs, behind_since,
    CASE WHEN n_newer_revs = 0 THEN 0
        ELSE (SELECT make_timestamp(epoch_us(max(fetched_at)))::DATE FROM head_fetches)
            - make_timestamp(epoch_us(behind_since))::DATE END::INTEGER AS days_behind
FROM later
