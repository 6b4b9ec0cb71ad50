-- uses: bronze_loyalty_events
SELECT event_id, customer_id, store_id, event_ts, timezone('Europe/London', event_ts)::DATE AS event_date,
    event_type, reward_id, batch_id, TIMESTAMPTZ '2026-10-21 07:00:00+00' AS loaded_at
FROM bronze_loyalty_events
