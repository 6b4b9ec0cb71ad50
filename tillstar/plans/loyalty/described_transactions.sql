-- uses: silver_transactions, bronze_stores, bronze_customers
-- Each transaction with its store, its customer's current tier and the number of dates that all of them span.
SELECT t.*, region, format, tier, date_trunc('month', transaction_date)::DATE AS month,
    max(transaction_date) OVER () - min(transaction_date) OVER () + 1 AS days
FROM silver_transactions t
JOIN bronze_stores USING (store_id)
LEFT JOIN bronze_customers USING (customer_id)
