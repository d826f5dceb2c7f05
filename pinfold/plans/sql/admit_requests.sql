-- uses: resolve_requests
SELECT seq, name,
    CASE WHEN name IS NULL THEN error
        WHEN name IN (SELECT name FROM packages) THEN 'duplicate'
        WHEN seq > min(CASE WHEN approved AND error IS NULL THEN seq END) OVER (PARTITION BY name) THEN 'duplicate'
        WHEN error IS NOT NULL THEN error
        WHEN NOT approved THEN 'declined'
        WHEN approved IS NULL THEN 'pending'
        ELSE 'added' END AS status
FROM resolve_requests JOIN requests USING (seq)
