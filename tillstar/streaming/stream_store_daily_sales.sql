-- uses: silver_transactions
SELECT store_id, transaction_date AS sales_date, count(*) AS total_transactions,
    sum(net_sales_amount)::DECIMAL(18, 2) AS net_sales, count(customer_id) AS identified_loyalty_transactions
FROM silver_transactions
GROUP BY ALL
