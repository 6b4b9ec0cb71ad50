SELECT if(grouping(transaction_id) = 0, 'unique_id', 'unique_combination') AS check_name,
    transaction_id, store_id, transaction_ts, customer_id, count(*) AS n_records
FROM staging_transactions
GROUP BY GROUPING SETS ((transaction_id), (store_id, transaction_ts, customer_id))
HAVING n_records > 1 AND (check_name = 'unique_combination' OR transaction_id IS NOT NULL)
