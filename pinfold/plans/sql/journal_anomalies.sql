-- uses: journal_steps
FROM (
    SELECT seq, unnest([
        CASE WHEN op = 'add' AND was_live THEN 'add_while_live' END,
        CASE WHEN op = 'update' AND NOT was_live THEN 'update_while_absent' END,
        CASE WHEN op = 'remove' AND NOT was_live THEN 'remove_while_absent' END,
        CASE WHEN op = 'update' AND was_live AND pinned_rev = previous_rev THEN 'pin_unchanged' END,
        CASE WHEN op IN ('add', 'update') AND (git_url || pkgbuild_path || pinned_rev) IS NULL
            THEN 'missing_values' END,
        CASE WHEN committed_at < previous_at THEN 'clock_backwards' END,
        CASE WHEN op NOT IN ('add', 'update', 'remove') THEN 'unknown_op' END
    ]) AS anomaly, name, previous_seq
    FROM journal_steps
)
WHERE anomaly IS NOT NULL
