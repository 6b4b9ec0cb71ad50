-- uses: silver_transactions, silver_loyalty_events
WITH activity AS (
    SELECT store_id, transaction_date AS day, net_sales_amount, transaction_id FROM silver_transactions
    UNION ALL BY NAME
    SELECT store_id, event_date AS day, event_id FROM silver_loyalty_events
)
SELECT region, format, date_trunc('month', day)::DATE AS month, sum(net_sales_amount)::DECIMAL(18, 2) AS total_sales,
    nullif(count(transaction_id), 0) AS transaction_count, nullif(count(event_id), 0) AS event_count
FROM activity LEFT JOIN bronze_stores USING (store_id)
GROUP BY ALL
