-- uses: reconcile_layers
-- The build's assertions. If the models are right, only the reconciliation of the store mart can fail.
WITH names(test_name) AS (
    SELECT concat_ws('.', layer || model, kind, id)
    FROM (VALUES ('bronze_'), ('silver_')) layers(layer), (VALUES ('not_null'), ('unique')) kinds(kind),
        (VALUES ('stores', 'store_id'), ('customers', 'customer_id'), ('transactions', 'transaction_id'),
            ('loyalty_events', 'event_id')) ids(model, id)
    UNION ALL
    SELECT concat_ws('.', model, kind, id)
    FROM (VALUES ('not_null'), ('unique')) kinds(kind),
        (VALUES ('fact_sales_transaction', 'transaction_id'), ('fact_loyalty_event', 'event_id'),
            ('dim_customer_scd', 'customer_key'), ('dim_store', 'store_key'), ('dim_reward', 'reward_key'),
            ('dim_date', 'date_key'), ('dim_date', 'full_date'), ('dim_time', 'time_key'),
            ('dim_time', 'minute_of_day'), ('customer_loyalty_activity', 'customer_key')) ids(model, id)
    UNION ALL
    SELECT layer || unnest([
        'stores.accepted_values.' || if(layer = 'silver_', 'store_format', 'format'), 'customers.accepted_values.tier',
        'transactions.accepted_values.payment_type', 'loyalty_events.accepted_values.event_type',
        'customers.relationships.home_store_id', 'transactions.relationships.store_id',
        'transactions.relationships.customer_id', 'loyalty_events.relationships.customer_id',
        'loyalty_events.relationships.store_id'])
    FROM (VALUES ('bronze_'), ('silver_')) layers(layer)
    UNION ALL
    SELECT unnest([
        'silver_transactions.not_null.store_id', 'silver_loyalty_events.not_null.customer_id',
        'dim_customer_scd.not_null.valid_from', 'dim_customer_scd.not_null.valid_to',
        'dim_customer_scd.not_null.customer_id', 'dim_customer_scd.no_overlap', 'dim_customer_scd.one_current',
        'fact_sales_transaction.not_null.transaction_date_key', 'fact_sales_transaction.not_null.customer_key',
        'fact_sales_transaction.not_null.store_key', 'fact_loyalty_event.not_null.event_date_key',
        'fact_loyalty_event.not_null.customer_key', 'fact_loyalty_event.not_null.reward_key',
        'dim_store.unique.store_id', 'store_daily_performance.unique_combination',
        'reward_redemption_daily.unique_combination', 'bronze_loyalty_events.required_if',
        'fact_sales_transaction.reconcile', 'fact_loyalty_event.reconcile'])
)
SELECT test_name, 0::BIGINT AS failures FROM names
UNION ALL
SELECT 'store_daily_performance.reconcile', (NOT passed)::BIGINT
FROM reconcile_layers WHERE check_name = 'reconcile_store_mart'
