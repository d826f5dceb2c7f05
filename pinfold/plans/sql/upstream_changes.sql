-- uses: comparable_packages
WITH sides AS (
    SELECT c.name, t.path, c.git_url, c.pinned_rev, c.head_rev,
        max(t.content) FILTER (t.rev = c.pinned_rev) AS at_pin,
        max(t.content) FILTER (t.rev = c.head_rev) AS at_head
    FROM comparable_packages c JOIN tree_files t ON t.git_url = c.git_url
    WHERE t.rev IN (c.pinned_rev, c.head_rev) AND starts_with(t.path, c.folder)
    GROUP BY c.name, t.path, c.git_url, c.pinned_rev, c.head_rev
)
SELECT name, path, git_url, pinned_rev, head_rev,
    CASE WHEN at_pin IS NULL THEN 'added' WHEN at_head IS NULL THEN 'deleted' ELSE 'modified' END AS change
FROM sides
WHERE at_pin IS DISTINCT FROM at_head
