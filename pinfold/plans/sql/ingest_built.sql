-- uses: listing_entries
SELECT name, version, line_no
FROM listing_entries
WHERE repository = 'local'
QUALIFY line_no = max(line_no) OVER (PARTITION BY name)
