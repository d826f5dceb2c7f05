-- uses: build_steps
WITH numbered AS (
    SELECT *, row_number() OVER history AS place,
        count(*) FILTER (NOT failed) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS spell
    FROM build_steps
    WINDOW history AS (PARTITION BY name ORDER BY run_id, pos)
)
SELECT name, arg_min(run_id, place) AS first_run_id, arg_min(pos, place) AS first_pos,
    arg_min(started_at, place) AS began_at, count(*) FILTER (failed) AS n_failures,
    count(DISTINCT host) FILTER (failed) AS n_builders, max(started_at) FILTER (NOT failed) AS recovered_at
FROM numbered
GROUP BY name, spell
HAVING n_failures > 0
