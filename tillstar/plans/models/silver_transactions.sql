-- uses: bronze_transactions
SELECT transaction_id, store_id, customer_id, transaction_ts,
    timezone('Europe/London', transaction_ts)::DATE AS transaction_date,
    basket_total AS net_sales_amount, item_count, payment_type, batch_id,
    TIMESTAMPTZ '2026-10-21 07:00:00+00' AS loaded_at
FROM bronze_transactions
