-- uses: bronze_stores
SELECT * EXCLUDE (ingested_at) RENAME (format AS store_format), TIMESTAMPTZ '2026-10-21 07:00:00+00' AS loaded_at
FROM bronze_stores
