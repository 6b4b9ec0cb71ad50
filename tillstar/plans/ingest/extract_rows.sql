-- uses: extract_values
SELECT dataset, batch_id, received_at AS ingested_at, file_row_number,
    max(as_integer) FILTER (column_name = 'store_id') AS store_id,
    max(raw_value) FILTER (column_name = 'store_name') AS store_name,
    max(raw_value) FILTER (column_name = 'region') AS region,
    max(raw_value) FILTER (column_name = 'format') AS format,
    max(as_date) FILTER (column_name = 'opened_date') AS opened_date,
    max(as_integer) FILTER (column_name = 'customer_id') AS customer_id,
    max(as_date) FILTER (column_name = 'signup_date') AS signup_date,
    max(raw_value) FILTER (column_name = 'tier') AS tier,
    max(as_integer) FILTER (column_name = 'home_store_id') AS home_store_id,
    max(as_integer) FILTER (column_name = 'transaction_id') AS transaction_id,
    max(as_timestamp) FILTER (column_name = 'transaction_ts') AS transaction_ts,
    max(as_decimal) FILTER (column_name = 'basket_total') AS basket_total,
    max(as_integer) FILTER (column_name = 'item_count') AS item_count,
    max(raw_value) FILTER (column_name = 'payment_type') AS payment_type,
    max(as_integer) FILTER (column_name = 'event_id') AS event_id,
    max(as_timestamp) FILTER (column_name = 'event_ts') AS event_ts,
    max(raw_value) FILTER (column_name = 'event_type') AS event_type,
    max(as_integer) FILTER (column_name = 'reward_id') AS reward_id
FROM extract_values
GROUP BY ALL
