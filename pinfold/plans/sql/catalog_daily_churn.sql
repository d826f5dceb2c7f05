-- uses: journal_steps
WITH dated AS (
    SELECT *, make_timestamp(epoch_us(committed_at))::DATE AS commit_day FROM journal_steps
), calendar AS (
    SELECT unnest(generate_series(min(commit_day), max(commit_day), INTERVAL 1 DAY))::DATE AS commit_day FROM dated
), counted AS (
    SELECT commit_day,
        count(*) FILTER (op <> 'remove' AND NOT was_live) AS n_entered,
        count(*) FILTER (op <> 'remove' AND was_live) AS n_updated,
        count(*) FILTER (op = 'remove' AND was_live) AS n_left
    FROM calendar LEFT JOIN dated USING (commit_day)
    GROUP BY commit_day
)
SELECT *, (sum(n_entered - n_left) OVER (ORDER BY commit_day))::BIGINT AS n_live FROM counted
