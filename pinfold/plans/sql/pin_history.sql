-- uses: journal_steps
SELECT name, seq AS from_seq, lead(seq) OVER history AS to_seq,
    committed_at AS valid_from, lead(committed_at) OVER history AS valid_to, git_url, pkgbuild_path, pinned_rev
FROM journal_steps
WHERE op = 'remove' OR NOT was_live OR git_url IS DISTINCT FROM previous_url
    OR pkgbuild_path IS DISTINCT FROM previous_path OR pinned_rev IS DISTINCT FROM previous_rev
WINDOW history AS (PARTITION BY name ORDER BY seq)
QUALIFY op <> 'remove'
