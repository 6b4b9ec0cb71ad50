-- One row per record and declared column, with the field's text and its value under each type.
WITH declared(dataset, column_name, type) AS (
    VALUES
        ('stores', 'store_id', 'integer'), ('stores', 'store_name', 'string'), ('stores', 'region', 'string'),
        ('stores', 'format', 'string'), ('stores', 'opened_date', 'date'),
        ('loyalty_customers', 'customer_id', 'integer'), ('loyalty_customers', 'signup_date', 'date'),
        ('loyalty_customers', 'tier', 'string'), ('loyalty_customers', 'home_store_id', 'integer'),
        ('transactions', 'transaction_id', 'integer'), ('transactions', 'store_id', 'integer'),
        ('transactions', 'transaction_ts', 'timestamp'), ('transactions', 'customer_id', 'integer'),
        ('transactions', 'basket_total', 'decimal'), ('transactions', 'item_count', 'integer'),
        ('transactions', 'payment_type', 'string'),
        ('loyalty_events', 'event_id', 'integer'), ('loyalty_events', 'customer_id', 'integer'),
        ('loyalty_events', 'event_ts', 'timestamp'), ('loyalty_events', 'event_type', 'string'),
        ('loyalty_events', 'reward_id', 'integer'), ('loyalty_events', 'store_id', 'integer')
),
records AS (
    SELECT batch_id, received_at, dataset, line_number,
        row_number() OVER (PARTITION BY batch_id, received_at, dataset ORDER BY line_number) - 1 AS file_row_number,
        [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM extract_lines
    WHERE line_text <> ''
),
texts AS (
    SELECT batch_id, received_at, dataset, r.line_number, r.file_row_number, column_name, type,
        nullif(r.fields[len(h.fields) + 1 - list_position(list_reverse(h.fields), column_name)], '') AS raw_value
    FROM records r
    JOIN records h USING (batch_id, received_at, dataset)
    JOIN declared USING (dataset)
    WHERE h.file_row_number = 0 AND r.file_row_number > 0
),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(raw_value, '[+-]?\d+') THEN TRY_CAST(raw_value AS BIGINT) END AS as_integer,
        CASE WHEN regexp_full_match(raw_value, '[+-]?(\d+\.?\d*|\.\d+)')
            THEN TRY_CAST(raw_value AS DECIMAL(8, 2)) END AS as_decimal,
        CASE WHEN regexp_full_match(raw_value, '\d{4}-\d\d-\d\d') THEN TRY_CAST(raw_value AS DATE) END AS as_date,
        CASE WHEN regexp_full_match(raw_value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(raw_value, '%Y-%m-%d %H:%M:%S') END AS wall_clock
    FROM texts
)
SELECT *,
    -- London's clocks change between 01:00 and 02:00, so that hour takes the offset of the hour before it.
    CASE WHEN hour(wall_clock) = 1 THEN timezone('Europe/London', wall_clock - INTERVAL 1 HOUR) + INTERVAL 1 HOUR
        ELSE timezone('Europe/London', wall_clock) END AS as_timestamp,
    raw_value IS NOT NULL AND CASE type
        WHEN 'integer' THEN as_integer IS NULL WHEN 'decimal' THEN as_decimal IS NULL
        WHEN 'date' THEN as_date IS NULL WHEN 'timestamp' THEN wall_clock IS NULL ELSE false END AS is_bad
FROM typed
