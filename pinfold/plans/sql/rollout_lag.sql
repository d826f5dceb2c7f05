-- uses: publications, dump_contents
WITH releases AS (
    SELECT name, version, min(started_at) AS published_at FROM publications GROUP BY name, version
), lags AS (
    SELECT name, version, min(epoch_us(captured_at) - epoch_us(published_at)) // 1000000 AS lag
    FROM releases JOIN dump_contents USING (name, version)
    WHERE captured_at >= published_at
    GROUP BY name, version, host
)
SELECT name, version, published_at, count(lag) AS n_hosts, min(lag) AS min_lag_s,
    list(lag ORDER BY lag)[(count(lag) + 1) // 2] AS median_lag_s, max(lag) AS max_lag_s
FROM releases LEFT JOIN lags USING (name, version)
GROUP BY name, version, published_at
