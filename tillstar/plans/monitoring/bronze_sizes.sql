-- uses: bronze_transactions, bronze_loyalty_events
SELECT 'STORES' AS dataset, count(*) AS row_count, max(ingested_at) AS newest FROM bronze_stores
UNION ALL SELECT 'LOYALTY_CUSTOMERS', count(*), max(ingested_at) FROM bronze_customers
UNION ALL SELECT 'TRANSACTIONS', count(*), max(ingested_at) FROM bronze_transactions
UNION ALL SELECT 'LOYALTY_EVENTS', count(*), max(ingested_at) FROM bronze_loyalty_events
