-- uses: extract_rows, extract_bad_values
SELECT r.*
FROM extract_rows r
ANTI JOIN extract_bad_values b ON b.batch_id = r.batch_id AND b.received_at = r.ingested_at
