-- uses: bronze_transactions, bronze_loyalty_events
WITH sizes(table_name, row_count, filled, different) AS (
    SELECT 'bronze_customers', count(*), count(customer_id), count(DISTINCT customer_id) FROM bronze_customers
    UNION ALL
    SELECT 'bronze_transactions', count(*), count(customer_id), count(DISTINCT customer_id) FROM bronze_transactions
    UNION ALL
    SELECT 'bronze_loyalty_events', count(*), count(customer_id), count(DISTINCT customer_id) FROM bronze_loyalty_events
)
SELECT unnest(['ACCOUNTADMIN', 'RETAIL_BI_ROLE']) AS role_name, table_name, 'customer_id' AS column_name,
    'identifier' AS pii_kind, 'MASK_IDENTIFIER_INTEGER' AS masking_policy_name, row_count,
    unnest([filled, 0]) AS visible_values, unnest([different, 0]) AS distinct_visible_values
FROM sizes
