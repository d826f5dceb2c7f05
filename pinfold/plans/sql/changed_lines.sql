-- uses: upstream_changes, file_texts
-- The lines of each changed file at both ends: none if it is absent, null if it is binary.
SELECT c.*,
    CASE WHEN c.change = 'added' THEN [] ELSE a.lines END AS old_lines,
    CASE WHEN c.change = 'deleted' THEN [] ELSE b.lines END AS new_lines
FROM upstream_changes c
LEFT JOIN file_texts a ON a.git_url = c.git_url AND a.rev = c.pinned_rev AND a.path = c.path
LEFT JOIN file_texts b ON b.git_url = c.git_url AND b.rev = c.head_rev AND b.path = c.path
