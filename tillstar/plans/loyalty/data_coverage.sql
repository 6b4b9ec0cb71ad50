-- uses: silver_transactions
SELECT count(DISTINCT transaction_date) FILTER (strftime(transaction_date, '%Y-%m') = '2026-10')
    AS days_with_data_this_month,
    min(transaction_date) AS first_date, max(transaction_date) AS latest_date,
    (latest_date - first_date)::INT AS history_days, (DATE '2026-10-21' - latest_date)::INT AS days_since_latest
FROM silver_transactions
