-- uses: bronze_stores, bronze_customers
WITH unmatched(table_name, column_name, orphan_id) AS (
    SELECT 'staging_customers', 'home_store_id', home_store_id
    FROM staging_customers ANTI JOIN bronze_stores ON store_id = home_store_id
    UNION ALL
    SELECT 'staging_transactions', 'store_id', store_id FROM staging_transactions
        ANTI JOIN bronze_stores USING (store_id)
    UNION ALL
    SELECT 'staging_transactions', 'customer_id', customer_id
    FROM staging_transactions ANTI JOIN bronze_customers USING (customer_id)
    UNION ALL
    SELECT 'staging_loyalty_events', 'store_id', store_id
    FROM staging_loyalty_events ANTI JOIN bronze_stores USING (store_id)
    UNION ALL
    SELECT 'staging_loyalty_events', 'customer_id', customer_id
    FROM staging_loyalty_events ANTI JOIN bronze_customers USING (customer_id)
)
SELECT *, count(*) AS n_records FROM unmatched WHERE orphan_id IS NOT NULL GROUP BY ALL
