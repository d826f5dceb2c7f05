-- uses: changed_lines
WITH texts AS (
    FROM changed_lines WHERE old_lines IS NOT NULL AND new_lines IS NOT NULL
), balances AS (
    SELECT name, path, line, sum(weight)::BIGINT AS balance
    FROM (
        SELECT name, path, unnest(old_lines) AS line, -1 AS weight FROM texts
        UNION ALL SELECT name, path, unnest(new_lines), 1 FROM texts
    )
    GROUP BY name, path, line
    HAVING balance <> 0
)
SELECT name, path, CASE WHEN balance > 0 THEN 'added' ELSE 'removed' END AS side, line, abs(balance) AS n FROM balances
UNION ALL
SELECT name, path, 'reordered', '', 0 FROM texts ANTI JOIN balances USING (name, path) WHERE change = 'modified'
UNION ALL
SELECT name, path, 'binary', '', 0 FROM changed_lines WHERE old_lines IS NULL OR new_lines IS NULL
