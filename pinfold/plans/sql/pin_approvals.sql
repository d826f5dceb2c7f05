-- uses: journal_steps
WITH answered AS (
    SELECT j.seq, j.name, j.pinned_rev, j.committed_at, r.seq AS answer_seq, r.approved, r.requested_at,
        r.requested_at <= greatest(j.committed_at, j.pushed_at) AS in_time
    FROM journal_steps j
    LEFT JOIN requests r
        ON r.kind = 'recipe' AND r.argument = j.name AND r.offered = j.pinned_rev AND r.approved IS NOT NULL
    WHERE j.op <> 'remove' AND if(j.was_live, j.pinned_rev IS DISTINCT FROM j.previous_rev, j.op <> 'add')
), summed AS (
    SELECT seq, name, pinned_rev, committed_at,
        arg_max(approved, answer_seq) FILTER (in_time) AS last_answer,
        arg_max(requested_at, answer_seq) FILTER (in_time) AS last_at,
        max(requested_at) FILTER (approved AND in_time) AS earlier_yes,
        min(requested_at) FILTER (approved AND NOT in_time) AS later_yes
    FROM answered
    GROUP BY ALL
)
SELECT seq, name, pinned_rev, committed_at, if(last_answer, last_at, coalesce(later_yes, earlier_yes)) AS approved_at,
    CASE WHEN last_answer THEN 'approved'
        WHEN later_yes IS NOT NULL THEN 'approved_late'
        WHEN earlier_yes IS NOT NULL THEN 'withdrawn'
        WHEN last_answer IS NULL THEN 'unanswered'
        ELSE 'declined' END AS status
FROM summed
