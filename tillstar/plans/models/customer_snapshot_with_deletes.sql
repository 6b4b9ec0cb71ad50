-- uses: valid_customer_rows
-- Every customer is looked for in each run from their first on. Where they are missing, their tier is null.
WITH months AS (SELECT DISTINCT date_trunc('month', timezone('UTC', ingested_at)) AS month FROM staging_customers),
members AS (
    SELECT DISTINCT ON (month, customer_id) *, date_trunc('month', timezone('UTC', ingested_at)) AS month
    FROM valid_customer_rows
    ORDER BY ingested_at DESC, batch_id DESC, file_row_number DESC
),
changes AS (
    SELECT *, timezone('UTC', month + INTERVAL 1 MONTH) AS run_at
    FROM (SELECT customer_id, min(month) AS first_month FROM members GROUP BY ALL)
    JOIN months ON month >= first_month
    LEFT JOIN members USING (customer_id, month)
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY month)
    QUALIFY tier IS DISTINCT FROM lag(tier) OVER timeline
        OR home_store_id IS DISTINCT FROM lag(home_store_id) OVER timeline
)
SELECT * FROM (
    SELECT customer_id, signup_date, tier, home_store_id, batch_id, run_at AS valid_from,
        lead(run_at) OVER (PARTITION BY customer_id ORDER BY run_at) AS valid_to
    FROM changes
)
WHERE tier IS NOT NULL
