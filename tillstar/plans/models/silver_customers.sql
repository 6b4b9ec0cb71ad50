-- uses: bronze_customers
SELECT * EXCLUDE (ingested_at), TIMESTAMPTZ '2026-10-21 07:00:00+00' AS loaded_at
FROM bronze_customers
