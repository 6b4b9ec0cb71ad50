-- uses: batch_manifests
SELECT batch_id, unnest(['stores', 'loyalty_customers', 'transactions', 'loyalty_events']) AS dataset,
    position, source_system, captured_at, timezone('UTC', captured_at)::DATE AS run_date,
    unnest([stores_rows, loyalty_customers_rows, transactions_rows, loyalty_events_rows]) AS row_count
FROM (SELECT *, row_number() OVER (ORDER BY captured_at DESC, batch_id DESC)::INT AS position FROM batch_manifests)
WHERE position <= 20
