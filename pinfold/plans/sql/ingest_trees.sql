-- uses: file_texts
SELECT git_url, rev, path, octet_length(content) AS size_bytes, sha256(content) AS digest,
    text IS NOT NULL AS is_text, len(lines) AS n_lines
FROM file_texts
