-- uses: ingest_heads
-- The packages whose pin and head were both exported.
SELECT p.*, h.head_rev, regexp_replace(p.pkgbuild_path, '[^/]*$', '') AS folder
FROM packages p JOIN ingest_heads h USING (git_url)
WHERE EXISTS (FROM tree_files t WHERE t.git_url = p.git_url AND t.rev = p.pinned_rev)
    AND EXISTS (FROM tree_files t WHERE t.git_url = p.git_url AND t.rev = h.head_rev)
