-- uses: batch_manifests, batch_check_ledger
SELECT last(batch_id ORDER BY captured_at, batch_id) AS latest_batch_id, max(captured_at) AS latest_batch_landed_at,
    (SELECT max(run_started_at) FROM batch_check_ledger) AS latest_check_run_at
FROM batch_manifests
