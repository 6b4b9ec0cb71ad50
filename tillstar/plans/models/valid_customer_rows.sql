-- uses: valid_store_rows
-- usable_from is when both the row and a valid row of its home store had landed.
SELECT c.*, greatest(c.ingested_at, s.since) AS usable_from
FROM staging_customers c
LEFT JOIN (SELECT store_id, min(ingested_at) AS since FROM valid_store_rows GROUP BY ALL) s
    ON s.store_id = home_store_id
WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL AND tier IN ('Bronze', 'Silver', 'Gold')
    AND (home_store_id IS NULL OR s.since IS NOT NULL)
