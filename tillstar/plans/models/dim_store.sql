-- uses: silver_stores
SELECT 'S' || store_id AS store_key, * EXCLUDE (batch_id, loaded_at)
FROM silver_stores
UNION ALL BY NAME
SELECT * FROM (VALUES ('-1', 'Unknown'), ('-2', 'Not Applicable')) members(store_key, store_name)
