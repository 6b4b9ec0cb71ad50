-- uses: silver_transactions, dim_store, dim_customer_scd
SELECT transaction_id,
    if(year(transaction_date) BETWEEN 2020 AND 2030, strftime(transaction_date, '%Y%m%d')::INT, -1)
        AS transaction_date_key,
    strftime(timezone('Europe/London', transaction_ts), '%H%M')::INT AS transaction_time_key,
    store_key,
    coalesce(c.customer_key, if(t.customer_id IS NULL, '-2', '-1')) AS customer_key,
    net_sales_amount, item_count, 1 AS transaction_count,
    (t.customer_id IS NOT NULL)::INT AS loyalty_identified_transaction_count,
    t.customer_id IS DISTINCT FROM c.customer_id AS customer_lookup_unresolved,
    batch_id, store_id, c.customer_id, c.valid_from AS customer_valid_from
FROM silver_transactions t
JOIN dim_store USING (store_id)
ASOF LEFT JOIN dim_customer_scd c ON c.customer_id = t.customer_id AND transaction_ts >= c.valid_from
