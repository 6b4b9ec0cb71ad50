-- uses: bronze_stores, bronze_customers
SELECT DISTINCT ON (event_id) * EXCLUDE (file_row_number)
FROM staging_loyalty_events
WHERE event_id IS NOT NULL AND event_ts IS NOT NULL
    AND (event_type IN ('signup', 'earn', 'tier_change') OR (event_type = 'redeem' AND reward_id IS NOT NULL))
    AND customer_id IN (SELECT customer_id FROM bronze_customers)
    AND (store_id IS NULL OR store_id IN (SELECT store_id FROM bronze_stores))
ORDER BY ingested_at DESC, batch_id DESC, file_row_number DESC
