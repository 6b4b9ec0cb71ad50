-- uses: fact_sales_transaction, fact_loyalty_event
WITH facts(fact_name, date_key, customer_key) AS (
    SELECT 'fact_sales_transaction', transaction_date_key, customer_key FROM fact_sales_transaction
    UNION ALL SELECT 'fact_loyalty_event', event_date_key, customer_key FROM fact_loyalty_event
)
SELECT fact_name, date_key, count(*) AS fact_rows, count(*) FILTER (customer_key <> '-2') AS identified_rows,
    count(*) FILTER (customer_key = '-1') AS unknown_rows, unknown_rows / nullif(identified_rows, 0) AS unknown_rate
FROM facts
GROUP BY fact_name, date_key
