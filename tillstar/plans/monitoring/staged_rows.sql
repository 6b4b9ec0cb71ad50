SELECT 'STORES' AS dataset, store_id AS id, batch_id, file_row_number, ingested_at FROM staging_stores
UNION ALL SELECT 'LOYALTY_CUSTOMERS', customer_id, batch_id, file_row_number, ingested_at FROM staging_customers
UNION ALL SELECT 'TRANSACTIONS', transaction_id, batch_id, file_row_number, ingested_at FROM staging_transactions
UNION ALL SELECT 'LOYALTY_EVENTS', event_id, batch_id, file_row_number, ingested_at FROM staging_loyalty_events
