-- uses: valid_transaction_rows
-- A run takes what landed after the newest row that the run before it could use. The last run sees all rows.
WITH runs(previous_run, run_started_at, horizon) AS (
    SELECT if(day = 18, TIMESTAMPTZ '-infinity', morning - INTERVAL 1 DAY), morning,
        if(day = 21, TIMESTAMPTZ 'infinity', morning)
    FROM (SELECT day, make_timestamptz(2026, 10, day, 7, 0, 0, 'UTC') AS morning FROM range(18, 22) days(day))
),
cursors AS (
    SELECT *, (
        SELECT coalesce(max(ingested_at), '1900-01-01 00:00:00+00') FROM valid_transaction_rows
        WHERE usable_from <= previous_run
    ) AS newest
    FROM runs
),
merged AS (
    SELECT DISTINCT ON (run_started_at, transaction_id) run_started_at AS merged_at, t.*
    FROM valid_transaction_rows t JOIN cursors ON usable_from <= horizon AND ingested_at > newest
    ORDER BY ingested_at DESC, batch_id DESC, file_row_number DESC
),
bronze AS (
    SELECT run_started_at, min(merged_at) AS first_merged_at, max(merged_at) AS last_merged_at,
        arg_max(basket_total, merged_at) AS basket_total, arg_max(ingested_at, merged_at) AS ingested_at
    FROM runs JOIN merged ON merged_at <= run_started_at
    GROUP BY run_started_at, transaction_id
)
SELECT run_started_at,
    (SELECT count(*) FROM staging_transactions s WHERE s.ingested_at > newest AND s.ingested_at <= horizon)
        AS rows_taken,
    count(*) FILTER (first_merged_at = run_started_at) AS rows_inserted,
    count(*) FILTER (first_merged_at < run_started_at AND last_merged_at = run_started_at) AS rows_updated,
    max(bronze.ingested_at) AS watermark_value, count(first_merged_at) AS silver_rows,
    coalesce(sum(bronze.basket_total), 0)::DECIMAL(18, 2) AS silver_sales, max(bronze.run_started_at) AS loaded_at
FROM cursors LEFT JOIN bronze USING (run_started_at)
GROUP BY run_started_at, newest, horizon
