-- uses: bronze_sizes
SELECT dataset, 'INGESTED_AT' AS watermark_column, newest AS watermark_value, row_count AS rows_at_watermark,
    TIMESTAMPTZ '2026-10-21 07:00:00+00' AS updated_at
FROM bronze_sizes
WHERE dataset <> 'STORES'
UNION ALL
SELECT 'STORES', 'INGESTED_AT', max(ingested_at), count(DISTINCT store_id), TIMESTAMPTZ '2026-07-01 00:00:00+00'
FROM valid_store_rows
WHERE ingested_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
