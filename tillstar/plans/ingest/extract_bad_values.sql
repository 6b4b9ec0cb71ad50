-- uses: extract_values
SELECT batch_id, received_at, dataset, line_number, column_name, raw_value
FROM extract_values
WHERE is_bad
