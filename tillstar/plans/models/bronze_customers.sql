-- uses: valid_customer_rows
SELECT DISTINCT ON (customer_id) * EXCLUDE (file_row_number, usable_from)
FROM valid_customer_rows
ORDER BY ingested_at DESC, batch_id DESC, file_row_number DESC
