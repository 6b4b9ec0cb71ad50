-- uses: valid_store_rows
SELECT DISTINCT ON (store_id) * EXCLUDE (file_row_number)
FROM valid_store_rows
ORDER BY ingested_at DESC, batch_id DESC, file_row_number DESC
