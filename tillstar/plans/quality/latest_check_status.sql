-- uses: batch_check_ledger
SELECT test_name, * EXCLUDE (test_name), status <> 'pass' AS is_failing,
    row_number() OVER (ORDER BY status = 'pass', test_name)::INT AS position
FROM (SELECT DISTINCT ON (test_name) * FROM batch_check_ledger ORDER BY run_started_at DESC, invocation_id DESC)
