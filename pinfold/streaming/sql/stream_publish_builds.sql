-- uses: publish_builds
SELECT name, version, run_id FROM publish_builds
