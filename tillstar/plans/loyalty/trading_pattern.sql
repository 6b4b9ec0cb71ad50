-- uses: described_transactions
SELECT format AS store_format, isodow(transaction_date)::INT AS day_of_week,
    strftime(transaction_date, '%a') AS day_name,
    hour(timezone('Europe/London', transaction_ts))::INT AS hour_24,
    count(*) AS transactions, sum(net_sales_amount)::DECIMAL(18, 2) AS net_sales,
    avg(net_sales_amount) AS average_basket
FROM described_transactions
WHERE year(transaction_date) BETWEEN 2020 AND 2030
GROUP BY ALL
