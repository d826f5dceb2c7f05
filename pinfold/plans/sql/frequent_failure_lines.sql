-- uses: build_steps
WITH cleaned AS (
    SELECT trim(
        regexp_replace(regexp_replace(line, '\x1b\[[0-9;]*m', '', 'g'), '[0-9]+', '0', 'g'), ' ' || chr(9) || chr(13)
    ) AS message
    FROM (SELECT unnest(string_split(log, chr(10))) AS line FROM build_steps WHERE failed)
)
SELECT message, count(*) AS approx_count
FROM cleaned
WHERE message <> ''
GROUP BY message
QUALIFY 200 * count(*) >= sum(count(*)) OVER ()
