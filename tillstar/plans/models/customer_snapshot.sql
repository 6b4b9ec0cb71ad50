-- uses: valid_customer_rows
-- Every daily run is replayed in full.
WITH runs AS (
    SELECT timezone('UTC', unnest(generate_series(
        timezone('UTC', min(usable_from))::DATE + TIME '07:00',
        timezone('UTC', max(usable_from)) + INTERVAL 1 DAY,
        INTERVAL 1 DAY
    ))) AS run_at
    FROM valid_customer_rows
),
seen AS (
    SELECT DISTINCT ON (run_at, customer_id) *
    FROM runs JOIN valid_customer_rows ON usable_from <= run_at
    ORDER BY ingested_at DESC, batch_id DESC, file_row_number DESC
),
openings AS (
    SELECT * FROM seen
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY run_at)
    QUALIFY tier IS DISTINCT FROM lag(tier) OVER timeline
        OR home_store_id IS DISTINCT FROM lag(home_store_id) OVER timeline
)
SELECT customer_id, signup_date, tier, home_store_id, batch_id, run_at AS valid_from,
    lead(run_at) OVER (PARTITION BY customer_id ORDER BY run_at) AS valid_to
FROM openings
