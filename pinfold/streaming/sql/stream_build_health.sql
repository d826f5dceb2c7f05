-- uses: build_steps
WITH windowed AS (
    SELECT *, floor(epoch(started_at) / (6 * 3600)) - unnest([0, 1, 2, 3]) AS slide FROM build_steps
)
SELECT to_timestamp(slide * 6 * 3600) AS window_start, count(*) AS n_steps, count(*) FILTER (failed) AS n_failed,
    count(*) FILTER (needs_key) AS n_needs_key, coalesce(sum(duration_ms), 0)::BIGINT AS build_ms
FROM windowed
GROUP BY slide
