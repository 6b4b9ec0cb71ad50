-- uses: valid_transaction_rows
WITH runs(previous_run, this_run) AS (
    VALUES (TIMESTAMPTZ '-infinity', TIMESTAMPTZ '2026-05-01 00:00:00+00'),
        ('2026-05-01 00:00:00+00', '2026-07-01 00:00:00+00'),
        ('2026-07-01 00:00:00+00', '2026-09-01 00:00:00+00'),
        ('2026-09-01 00:00:00+00', 'infinity')
),
cursors AS (
    SELECT this_run, (SELECT max(ingested_at) FROM valid_transaction_rows WHERE usable_from < previous_run) AS newest
    FROM runs
)
SELECT DISTINCT ON (transaction_id) t.* EXCLUDE (file_row_number, usable_from)
FROM valid_transaction_rows t
JOIN cursors ON usable_from < this_run AND (newest IS NULL OR ingested_at > newest - INTERVAL 72 HOURS)
ORDER BY this_run DESC, ingested_at DESC, batch_id DESC, file_row_number DESC
