-- uses: dim_customer_scd, silver_transactions, silver_loyalty_events
WITH activity AS (
    SELECT customer_id, transaction_date, DATE '2026-10-21' - transaction_date AS age, net_sales_amount
    FROM silver_transactions
    UNION ALL BY NAME
    SELECT customer_id, event_date, event_type FROM silver_loyalty_events
),
totals AS (
    SELECT customer_key, tier, signup_date,
        min(transaction_date) AS first_transaction_date, max(transaction_date) AS latest_transaction_date,
        max(event_date) AS latest_event_date,
        ifnull(sum(net_sales_amount) FILTER (age <= 30), 0)::DECIMAL(18, 2) AS sales_last_30d,
        count(*) FILTER (age <= 30) AS visits_last_30d,
        ifnull(sum(net_sales_amount) FILTER (age <= 60), 0)::DECIMAL(18, 2) AS sales_last_60d,
        count(*) FILTER (age <= 60) AS visits_last_60d,
        ifnull(sum(net_sales_amount) FILTER (age <= 90), 0)::DECIMAL(18, 2) AS sales_last_90d,
        count(*) FILTER (age <= 90) AS visits_last_90d,
        count(*) FILTER (event_type = 'earn') AS earn_count, count(*) FILTER (event_type = 'redeem') AS redeem_count
    FROM dim_customer_scd LEFT JOIN activity USING (customer_id)
    WHERE is_current AND customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    greatest(ifnull(latest_transaction_date, signup_date), ifnull(latest_event_date, signup_date))
        AS latest_activity_date,
    (DATE '2026-10-21' - latest_activity_date)::INT AS days_since_latest_activity,
    CASE WHEN ifnull(latest_transaction_date, latest_event_date) IS NULL THEN 'joined_never_active'
        WHEN days_since_latest_activity <= 30 THEN 'active'
        WHEN days_since_latest_activity <= 90 THEN 'at_risk' ELSE 'dormant' END AS customer_status
FROM totals
