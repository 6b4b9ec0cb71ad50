UNPIVOT (
    SELECT 'staging_stores' AS table_name, count(*) - count(COLUMNS(* EXCLUDE (batch_id, file_row_number, ingested_at)))
    FROM staging_stores
    UNION ALL BY NAME
    SELECT 'staging_customers' AS table_name, count(*) - count(COLUMNS(['customer_id', 'signup_date', 'tier']))
    FROM staging_customers
    UNION ALL BY NAME
    SELECT 'staging_transactions' AS table_name,
        count(*) - count(COLUMNS(* EXCLUDE (customer_id, batch_id, file_row_number, ingested_at)))
    FROM staging_transactions
    UNION ALL BY NAME
    SELECT 'staging_loyalty_events' AS table_name, count(*) - count(COLUMNS('^event_|customer_id')),
        count(*) FILTER (event_type = 'redeem' AND reward_id IS NULL) AS reward_id
    FROM staging_loyalty_events
) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE n_records
