-- uses: extract_rows, extract_bad_values
WITH deliveries AS (SELECT DISTINCT batch_id, received_at FROM extract_lines),
first_sound AS (
    SELECT batch_id, min(received_at) AS landed_at
    FROM deliveries ANTI JOIN extract_bad_values USING (batch_id, received_at)
    GROUP BY batch_id
)
SELECT d.batch_id, d.received_at,
    CASE WHEN d.received_at > landed_at THEN 'ALREADY_LANDED_TODAY'
        WHEN d.received_at = landed_at THEN 'LANDED' ELSE 'FAILED' END AS status,
    count(*) FILTER (dataset = 'stores') AS stores_rows,
    count(*) FILTER (dataset = 'loyalty_customers') AS loyalty_customers_rows,
    count(*) FILTER (dataset = 'transactions') AS transactions_rows,
    count(*) FILTER (dataset = 'loyalty_events') AS loyalty_events_rows
FROM deliveries d
LEFT JOIN first_sound f ON f.batch_id = d.batch_id
LEFT JOIN extract_rows r ON r.batch_id = d.batch_id AND r.ingested_at = d.received_at AND r.ingested_at = landed_at
GROUP BY ALL
