-- uses: build_steps
SELECT run_id, pos, name, failed, needs_key FROM build_steps
