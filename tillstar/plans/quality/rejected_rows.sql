-- uses: bronze_stores, bronze_customers
WITH stores AS (SELECT store_id FROM bronze_stores),
customers AS (SELECT customer_id FROM bronze_customers),
verdicts(dataset, batch_id, file_row_number, ingested_at, record_id, failed_columns) AS (
    SELECT 'stores', batch_id, file_row_number, ingested_at, store_id, concat_ws(',',
        if(format IN ('High street', 'Drive-thru', 'Travel'), NULL, 'format'),
        if(opened_date IS NOT NULL, NULL, 'opened_date'),
        if(length(region) <= 100, NULL, 'region'),
        if(store_id IS NOT NULL, NULL, 'store_id'),
        if(length(store_name) <= 200, NULL, 'store_name'))
    FROM staging_stores
    UNION ALL
    SELECT 'loyalty_customers', batch_id, file_row_number, ingested_at, customer_id, concat_ws(',',
        if(customer_id IS NOT NULL, NULL, 'customer_id'),
        if(home_store_id IS NULL OR home_store_id IN (FROM stores), NULL, 'home_store_id'),
        if(signup_date IS NOT NULL, NULL, 'signup_date'),
        if(tier IN ('Bronze', 'Silver', 'Gold'), NULL, 'tier'))
    FROM staging_customers
    UNION ALL
    SELECT 'transactions', batch_id, file_row_number, ingested_at, transaction_id, concat_ws(',',
        if(basket_total IS NOT NULL, NULL, 'basket_total'),
        if(customer_id IS NULL OR customer_id IN (FROM customers), NULL, 'customer_id'),
        if(item_count IS NOT NULL, NULL, 'item_count'),
        if(payment_type IN ('Card', 'App', 'Cash'), NULL, 'payment_type'),
        if(store_id IN (FROM stores), NULL, 'store_id'),
        if(transaction_id IS NOT NULL, NULL, 'transaction_id'),
        if(transaction_ts IS NOT NULL, NULL, 'transaction_ts'))
    FROM staging_transactions
    UNION ALL
    SELECT 'loyalty_events', batch_id, file_row_number, ingested_at, event_id, concat_ws(',',
        if(customer_id IN (FROM customers), NULL, 'customer_id'),
        if(event_id IS NOT NULL, NULL, 'event_id'),
        if(event_ts IS NOT NULL, NULL, 'event_ts'),
        if(event_type IN ('signup', 'earn', 'redeem', 'tier_change'), NULL, 'event_type'),
        if(event_type = 'redeem' AND reward_id IS NULL, 'reward_id', NULL),
        if(store_id IS NULL OR store_id IN (FROM stores), NULL, 'store_id'))
    FROM staging_loyalty_events
)
SELECT * FROM verdicts WHERE failed_columns <> ''
