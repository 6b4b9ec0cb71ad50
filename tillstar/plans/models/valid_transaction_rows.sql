-- uses: valid_store_rows, valid_customer_rows
-- usable_from is when the row, its store and its customer had all landed.
SELECT t.*, greatest(t.ingested_at, s.since, c.since) AS usable_from
FROM staging_transactions t
JOIN (SELECT store_id, min(ingested_at) AS since FROM valid_store_rows GROUP BY ALL) s USING (store_id)
LEFT JOIN (SELECT customer_id, min(usable_from) AS since FROM valid_customer_rows GROUP BY ALL) c USING (customer_id)
WHERE transaction_id IS NOT NULL AND transaction_ts IS NOT NULL AND basket_total IS NOT NULL
    AND item_count IS NOT NULL AND payment_type IN ('Card', 'App', 'Cash')
    AND (t.customer_id IS NULL OR c.since IS NOT NULL)
