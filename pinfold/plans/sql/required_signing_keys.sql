-- uses: file_texts, missing_signing_keys
WITH recipes AS (
    SELECT p.name, regexp_replace(t.text, '#[^\n]*', '', 'g') AS code
    FROM packages p JOIN file_texts t ON t.git_url = p.git_url AND t.rev = p.pinned_rev AND t.path = p.pkgbuild_path
    WHERE string_split(t.path, '/')[-1] = 'PKGBUILD'
), lists AS (
    SELECT name, unnest(regexp_extract_all(code, '\bvalidpgpkeys\+?=\(([^)]*)\)', 1)) AS declared FROM recipes
), keys AS (
    SELECT name, upper(right(unnest(regexp_extract_all(declared, '[0-9A-Fa-f]{16,}')), 16)) AS key_id FROM lists
)
SELECT key_id, count(DISTINCT name) AS n_packages, max(last_seen) AS last_missed_at
FROM keys LEFT JOIN missing_signing_keys USING (key_id)
GROUP BY key_id
