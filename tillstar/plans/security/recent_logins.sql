SELECT *, timezone('UTC', event_timestamp)::DATE AS login_date
FROM login_history
WHERE event_timestamp >= TIMESTAMPTZ '2026-09-21 07:00:00+00'
