-- uses: silver_loyalty_events, dim_store, dim_customer_scd
SELECT event_id,
    if(year(event_date) BETWEEN 2020 AND 2030, strftime(event_date, '%Y%m%d')::INT, -1) AS event_date_key,
    ifnull(c.customer_key, '-1') AS customer_key, ifnull(store_key, '-2') AS store_key,
    if(reward_id IS NULL, '-2', '-1') AS reward_key, reward_id, event_type, 1 AS event_count,
    (event_type = 'signup')::INT AS signup_count, (event_type = 'earn')::INT AS earn_count,
    (event_type = 'redeem')::INT AS redeem_count, (event_type = 'tier_change')::INT AS tier_change_count,
    batch_id, store_id, c.customer_id, c.valid_from AS customer_valid_from
FROM silver_loyalty_events e
LEFT JOIN dim_store USING (store_id)
ASOF LEFT JOIN dim_customer_scd c ON c.customer_id = e.customer_id AND event_ts >= c.valid_from
