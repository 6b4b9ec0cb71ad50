-- uses: bronze_transactions, bronze_loyalty_events
WITH everything AS (
    SELECT store_name FROM bronze_stores
    UNION ALL BY NAME SELECT tier FROM bronze_customers
    UNION ALL BY NAME SELECT transaction_ts, basket_total, customer_id FROM bronze_transactions
    UNION ALL BY NAME SELECT event_ts, event_type, reward_id FROM bronze_loyalty_events
)
SELECT count(store_name) AS n_stores, count(tier) AS n_customers,
    count(transaction_ts) AS n_transactions, count(event_ts) AS n_events,
    min(transaction_ts) AS txn_date_min, max(transaction_ts) AS txn_date_max,
    min(event_ts) AS event_date_min, max(event_ts) AS event_date_max,
    n_customers AS total_signups,
    count(*) FILTER (event_type = 'earn') AS total_earns, count(*) FILTER (event_type = 'redeem') AS total_redeems,
    if(total_earns = 0, 0, total_redeems / total_earns) AS overall_rr,
    if(n_transactions = 0, 0, count(customer_id) / n_transactions) AS loyalty_txn_share,
    count(DISTINCT reward_id) AS n_distinct_rewards, avg(basket_total) AS avg_basket_all
FROM everything
