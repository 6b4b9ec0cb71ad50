-- uses: described_transactions
SELECT region, format, tier, payment_type, month, sum(net_sales_amount)::DECIMAL(18, 2) AS total_sales,
    avg(net_sales_amount) AS avg_basket, count(*) AS transaction_count
FROM described_transactions
GROUP BY ALL
