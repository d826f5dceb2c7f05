-- The parts of every well-formed package file path that any table mentions.
WITH pieces AS (
    SELECT path, string_split(path, '-') AS piece, array_to_string(piece[:-4], '-') AS stem
    FROM (
        SELECT path FROM artifacts
        UNION SELECT unnest(files) FROM run_results
        UNION SELECT unnest(outputs) FROM recipe_probes
    )
)
SELECT path, stem, string_split(stem, '/')[-1] AS name, piece[-3] || '-' || piece[-2] AS version, piece[-1] AS tail,
    ends_with(path, '.pkg.tar.zst') OR ends_with(path, '.pkg.tar.xz') AS is_archive
FROM pieces
WHERE len(piece) >= 4 AND stem <> '' AND NOT ends_with(stem, '/')
    AND len(list_filter(piece[-3:], lambda part: part = '' OR contains(part, '/'))) = 0
