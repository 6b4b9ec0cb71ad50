-- uses: silver_loyalty_events
SELECT event_date AS redemption_date, store_id, ifnull(store_name, 'Not Applicable') AS store_name, reward_id,
    count(*) AS redemption_count
FROM silver_loyalty_events LEFT JOIN bronze_stores USING (store_id)
WHERE event_type = 'redeem' AND year(event_date) BETWEEN 2020 AND 2030
GROUP BY ALL
