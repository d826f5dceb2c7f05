-- uses: dump_contents
SELECT d.*
FROM dump_contents d
JOIN (SELECT host, max(captured_at) AS captured_at FROM inventory_lines GROUP BY host) USING (host, captured_at)
