-- uses: staged_rows, bronze_sizes
SELECT dataset, count(DISTINCT id) AS staged_keys, row_count AS published_keys,
    staged_keys - row_count AS rejected_keys,
    if(staged_keys = 0, 0, rejected_keys * 100000 // staged_keys * 0.001)::DECIMAL(5, 2) AS reject_rate_pct
FROM bronze_sizes LEFT JOIN staged_rows USING (dataset)
GROUP BY dataset, row_count
