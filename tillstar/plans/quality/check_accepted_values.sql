WITH bad(table_name, column_name, bad_value) AS (
    SELECT 'staging_stores', 'format', format FROM staging_stores
    WHERE format NOT IN ('High street', 'Drive-thru', 'Travel')
    UNION ALL
    SELECT 'staging_customers', 'tier', tier FROM staging_customers WHERE tier NOT IN ('Bronze', 'Silver', 'Gold')
    UNION ALL
    SELECT 'staging_transactions', 'payment_type', payment_type FROM staging_transactions
    WHERE payment_type NOT IN ('Card', 'App', 'Cash')
    UNION ALL
    SELECT 'staging_loyalty_events', 'event_type', event_type FROM staging_loyalty_events
    WHERE event_type NOT IN ('signup', 'earn', 'redeem', 'tier_change')
)
SELECT *, count(*) AS n_records FROM bad GROUP BY ALL
