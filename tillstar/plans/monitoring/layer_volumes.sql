-- uses: fact_sales_transaction, fact_loyalty_event
WITH sizes(object_name, row_count) AS (
    SELECT 'staging_stores', count(*) FROM staging_stores
    UNION ALL SELECT 'staging_customers', count(*) FROM staging_customers
    UNION ALL SELECT 'staging_transactions', count(*) FROM staging_transactions
    UNION ALL SELECT 'staging_loyalty_events', count(*) FROM staging_loyalty_events
    UNION ALL SELECT 'bronze_stores', count(*) FROM bronze_stores
    UNION ALL SELECT 'bronze_customers', count(*) FROM bronze_customers
    UNION ALL SELECT 'bronze_transactions', count(*) FROM bronze_transactions
    UNION ALL SELECT 'bronze_loyalty_events', count(*) FROM bronze_loyalty_events
    UNION ALL SELECT 'dim_store', count(*) FROM dim_store
    UNION ALL SELECT 'dim_customer_scd', count(*) FROM dim_customer_scd
    UNION ALL SELECT 'fact_sales_transaction', count(*) FROM fact_sales_transaction
    UNION ALL SELECT 'fact_loyalty_event', count(*) FROM fact_loyalty_event
)
SELECT CASE split_part(object_name, '_', 1) WHEN 'staging' THEN 'Raw landing'
        WHEN 'bronze' THEN 'Bronze (contract-filtered)' ELSE 'Transformed (Gold)' END AS layer,
    object_name, row_count, TIMESTAMPTZ '2026-10-21 07:00:00+00' AS snapshot_at
FROM sizes
