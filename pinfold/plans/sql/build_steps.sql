-- Each step of the commands that compile, once.
SELECT DISTINCT *, exit_code <> 0 AS failed,
    contains(log, 'One or more PGP signatures could not be verified') IS TRUE AS needs_key
FROM run_results
WHERE command IN ('build', 'upgrade')
