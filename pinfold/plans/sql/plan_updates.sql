-- uses: upstream_changes, comparable_packages, recipe_versions, ingest_built
WITH offers AS (
    SELECT DISTINCT name, 'recipe' AS kind, head_rev AS target FROM upstream_changes
    UNION ALL
    SELECT name, 'vcs', version
    FROM recipe_versions ANTI JOIN ingest_built USING (name, version)
    WHERE is_vcs AND version IS NOT NULL
), answers AS (
    SELECT argument AS name, kind, offered AS target, approved, requested_at
    FROM requests
    WHERE approved IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY argument, kind, offered)
), answered AS (
    FROM offers LEFT JOIN answers USING (name, kind, target)
)
SELECT p.name,
    CASE WHEN r.approved THEN 'recipe_update'
        WHEN v.approved THEN 'vcs_update'
        WHEN r.target IS NOT NULL AND r.approved IS NULL OR v.target IS NOT NULL AND v.approved IS NULL THEN 'pending'
        WHEN r.target IS NOT NULL OR v.target IS NOT NULL THEN 'declined'
        WHEN p.name NOT IN (SELECT name FROM comparable_packages) THEN 'unreachable'
        WHEN p.is_vcs AND p.version IS NULL THEN 'unknown_version'
        ELSE 'unchanged' END AS action,
    CASE WHEN r.approved THEN r.target WHEN v.approved THEN v.target END AS target,
    CASE WHEN r.approved THEN r.requested_at WHEN v.approved THEN v.requested_at END AS approved_at
FROM recipe_versions p
LEFT JOIN answered r ON r.name = p.name AND r.kind = 'recipe'
LEFT JOIN answered v ON v.name = p.name AND v.kind = 'vcs'
