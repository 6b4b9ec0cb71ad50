-- uses: fact_sales_transaction, fact_loyalty_event
WITH activity AS (
    SELECT transaction_date_key AS date_key, store_id, transaction_id, net_sales_amount, customer_key
    FROM fact_sales_transaction
    UNION ALL BY NAME
    SELECT event_date_key AS date_key, store_id, event_type FROM fact_loyalty_event
)
SELECT try_strptime(date_key::TEXT, '%Y%m%d')::DATE AS performance_date, store_id, store_name, region,
    count(transaction_id) AS total_transactions,
    ifnull(sum(net_sales_amount), 0)::DECIMAL(18, 2) AS net_sales,
    avg(net_sales_amount) AS average_basket,
    count(*) FILTER (customer_key <> '-2') AS identified_loyalty_transactions,
    avg((customer_key <> '-2')::INT) AS loyalty_scan_rate,
    count(DISTINCT customer_key) FILTER (customer_key NOT IN ('-1', '-2')) AS distinct_loyalty_customers,
    count(*) FILTER (event_type = 'signup') AS signups,
    count(*) FILTER (event_type = 'earn') AS earn_events,
    count(*) FILTER (event_type = 'redeem') AS redemptions,
    count(*) FILTER (event_type = 'tier_change') AS tier_changes
FROM activity JOIN bronze_stores USING (store_id)
WHERE date_key <> -1
GROUP BY ALL
