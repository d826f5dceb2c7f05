WITH marked AS (
    SELECT *,
        max(fetch_id) OVER (PARTITION BY git_url) AS last_id,
        max(CASE WHEN head_rev IS NOT NULL THEN fetch_id END) OVER (PARTITION BY git_url) AS good_id
    FROM head_fetches
)
SELECT git_url,
    max(head_rev) FILTER (fetch_id = last_id) AS head_rev,
    max(head_rev) FILTER (fetch_id = good_id) AS last_good_rev,
    max(fetched_at) FILTER (fetch_id = good_id) AS last_good_at,
    count(*) FILTER (good_id IS NULL OR fetch_id > good_id) AS n_failed_since
FROM marked
GROUP BY git_url
