-- uses: silver_customers, store_daily_performance, customer_loyalty_activity, reward_redemption_daily
-- All columns but invocation_id and execution_time.
WITH models(model_name, materialization, row_count) AS (
    SELECT 'bronze_stores', 'table', count(*) FROM bronze_stores
    UNION ALL SELECT 'bronze_customers', 'table', count(*) FROM bronze_customers
    UNION ALL SELECT 'bronze_transactions', 'incremental', count(*) FROM bronze_transactions
    UNION ALL SELECT 'bronze_loyalty_events', 'table', count(*) FROM bronze_loyalty_events
    UNION ALL SELECT 'silver_stores', 'view', count(*) FROM silver_stores
    UNION ALL SELECT 'silver_customers', 'view', count(*) FROM silver_customers
    UNION ALL SELECT 'silver_transactions', 'view', count(*) FROM silver_transactions
    UNION ALL SELECT 'silver_loyalty_events', 'view', count(*) FROM silver_loyalty_events
    UNION ALL SELECT 'dim_customer_scd', 'table', count(*) FROM dim_customer_scd
    UNION ALL SELECT 'dim_store', 'table', count(*) FROM dim_store
    UNION ALL VALUES ('dim_reward', 'table', 2), ('dim_date', 'table', 4018), ('dim_time', 'table', 1440)
    UNION ALL SELECT 'fact_sales_transaction', 'table', count(*) FROM fact_sales_transaction
    UNION ALL SELECT 'fact_loyalty_event', 'table', count(*) FROM fact_loyalty_event
    UNION ALL SELECT 'store_daily_performance', 'view', count(*) FROM store_daily_performance
    UNION ALL SELECT 'customer_loyalty_activity', 'view', count(*) FROM customer_loyalty_activity
    UNION ALL SELECT 'reward_redemption_daily', 'view', count(*) FROM reward_redemption_daily
)
SELECT model_name, materialization, 'success' AS status, row_count FROM models
