-- The platform's queries once under their day, and the recent ones once more without it.
WITH own AS (
    SELECT *, timezone('UTC', start_time)::DATE AS day FROM query_history WHERE starts_with(warehouse_name, 'RETAIL_')
)
SELECT 'day' AS grain, * FROM own
UNION ALL
SELECT 'last_30_days', * REPLACE (NULL AS day) FROM own WHERE day >= DATE '2026-09-21'
