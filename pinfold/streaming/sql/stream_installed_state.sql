-- uses: ingest_installed
SELECT host, name, version, is_explicit, captured_at FROM ingest_installed
