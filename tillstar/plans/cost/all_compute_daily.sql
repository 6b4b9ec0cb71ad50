-- uses: warehouse_credits_daily, ai_credits_daily
SELECT usage_date, ifnull('Warehouse: ' || warehouse_name, 'Cortex: ' || source) AS compute_source,
    ifnull(credits_used, credits) AS credits
FROM (FROM warehouse_credits_daily UNION ALL BY NAME FROM ai_credits_daily)
