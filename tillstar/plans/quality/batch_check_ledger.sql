-- uses: bronze_stores
-- All columns but execution_time.
WITH runs AS (
    SELECT batch_id, max(ingested_at) AS run_started_at
    FROM (FROM staging_transactions UNION ALL BY NAME FROM staging_loyalty_events)
    GROUP BY batch_id
),
outcomes(batch_id, test_name, failures, problem) AS (
    SELECT batch_id, 'not_null_basket_total', count(*) - count(basket_total), 'row(s) without basket_total'
    FROM staging_transactions GROUP BY batch_id
    UNION ALL
    SELECT batch_id, 'unique_transaction_id', count(transaction_id) FILTER (copies > 1),
        'repeated value(s) of transaction_id'
    FROM (SELECT batch_id, transaction_id, count(*) AS copies FROM staging_transactions GROUP BY ALL) GROUP BY batch_id
    UNION ALL
    SELECT batch_id, 'accepted_values_payment_type',
        count(DISTINCT payment_type) FILTER (payment_type NOT IN ('Card', 'App', 'Cash')),
        'value(s) of payment_type other than Card, App, Cash'
    FROM staging_transactions GROUP BY batch_id
    UNION ALL
    SELECT t.batch_id, 'relationships_store_id', count(t.store_id) - count(s.store_id),
        'row(s) with an unknown store_id'
    FROM staging_transactions t LEFT JOIN bronze_stores s ON s.store_id = t.store_id GROUP BY t.batch_id
    UNION ALL
    SELECT batch_id, 'not_null_customer_id', count(*) - count(customer_id), 'row(s) without customer_id'
    FROM staging_loyalty_events GROUP BY batch_id
    UNION ALL
    SELECT batch_id, 'redeem_requires_reward_id', count(*) FILTER (event_type = 'redeem' AND reward_id IS NULL),
        'row(s) with event_type redeem but without reward_id'
    FROM staging_loyalty_events GROUP BY batch_id
)
SELECT batch_id AS invocation_id, run_started_at, test_name, if(failures = 0, 'pass', 'fail') AS status, failures,
    failures || ' ' || problem AS message
FROM runs JOIN outcomes USING (batch_id)
