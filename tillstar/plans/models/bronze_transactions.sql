-- uses: valid_transaction_rows
SELECT DISTINCT ON (transaction_id) * EXCLUDE (file_row_number, usable_from)
FROM valid_transaction_rows
ORDER BY ingested_at DESC, batch_id DESC, file_row_number DESC
