-- uses: batch_check_ledger
SELECT invocation_id, run_started_at, count(*) AS test_count, count(*) FILTER (status = 'pass') AS pass_count,
    test_count - pass_count AS fail_count, round(100 * pass_count / test_count)::INT AS pass_rate_pct,
    count(*) OVER () AS total_runs, (SELECT count(DISTINCT test_name) FROM batch_check_ledger) AS distinct_test_count
FROM batch_check_ledger
GROUP BY invocation_id, run_started_at
ORDER BY run_started_at DESC, invocation_id DESC
LIMIT 20
