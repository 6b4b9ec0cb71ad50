-- uses: staged_rows, bronze_sizes
SELECT dataset, max(ingested_at) AS latest_staged_at, newest AS latest_published_at,
    date_diff('minute', timezone('UTC', newest), timezone('UTC', latest_staged_at)) AS bronze_lag_minutes,
    newest IS NULL OR newest < TIMESTAMPTZ '2026-10-21 06:00:00+00' AS is_stale
FROM bronze_sizes LEFT JOIN staged_rows USING (dataset)
GROUP BY dataset, newest
