WITH gaps AS (
    SELECT git_url, fetched_at,
        epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY git_url ORDER BY fetched_at) AS gap
    FROM head_fetches
    WHERE head_rev IS NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 30 * 60 * 1000000) OVER (PARTITION BY git_url ORDER BY fetched_at) AS outage
    FROM gaps
)
SELECT git_url, min(fetched_at) AS began_at, max(fetched_at) AS last_failed_at, count(*) AS n_failures
FROM numbered
GROUP BY git_url, outage
