-- uses: store_daily_performance
WITH lefts(check_name, row_count, amount) AS (
    SELECT 'reconcile_sales', count(*), ifnull(sum(net_sales_amount), 0) FROM silver_transactions
    UNION ALL SELECT 'reconcile_loyalty_events', count(*), NULL FROM silver_loyalty_events
    UNION ALL SELECT 'reconcile_store_mart', count(*), ifnull(sum(net_sales_amount), 0) FROM fact_sales_transaction
    WHERE store_id IS NOT NULL
),
rights(check_name, row_count, amount) AS (
    SELECT 'reconcile_sales', count(*), ifnull(sum(net_sales_amount), 0) FROM fact_sales_transaction
    UNION ALL SELECT 'reconcile_loyalty_events', count(*), NULL FROM fact_loyalty_event
    UNION ALL SELECT 'reconcile_store_mart', ifnull(sum(total_transactions), 0)::BIGINT, ifnull(sum(net_sales), 0)
    FROM store_daily_performance
)
SELECT check_name, l.row_count AS left_count, r.row_count AS right_count,
    l.amount::DECIMAL(18, 2) AS left_amount, r.amount::DECIMAL(18, 2) AS right_amount,
    left_count = right_count AND ifnull(abs(left_amount - right_amount), 0) <= 0.01 AS passed
FROM lefts l JOIN rights r USING (check_name)
