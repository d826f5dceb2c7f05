-- Each distinct journal entry beside the same name's previous one.
SELECT *,
    lag(seq) OVER history AS previous_seq,
    coalesce(lag(op) OVER history <> 'remove', false) AS was_live,
    lag(git_url) OVER history AS previous_url,
    lag(pkgbuild_path) OVER history AS previous_path,
    lag(pinned_rev) OVER history AS previous_rev,
    lag(committed_at) OVER history AS previous_at
FROM (SELECT DISTINCT * FROM catalog_journal)
WINDOW history AS (PARTITION BY name ORDER BY seq)
