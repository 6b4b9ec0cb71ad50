-- uses: warehouse_credits_daily
SELECT usage_date,
    sum(credits_used) FILTER (warehouse_name = 'RETAIL_LOAD_WH')::DECIMAL(28, 6) AS retail_load_wh,
    sum(credits_used) FILTER (warehouse_name = 'RETAIL_TRANSFORM_WH')::DECIMAL(28, 6) AS retail_transform_wh,
    sum(credits_used) FILTER (warehouse_name = 'RETAIL_BI_WH')::DECIMAL(28, 6) AS retail_bi_wh,
    sum(credits_used) FILTER (warehouse_name = 'RETAIL_CI_WH')::DECIMAL(28, 6) AS retail_ci_wh,
    sum(credits_used) FILTER (NOT regexp_full_match(warehouse_name, 'RETAIL_(LOAD|TRANSFORM|BI|CI)_WH'))::DECIMAL(28, 6)
        AS other_warehouses
FROM warehouse_credits_daily
WHERE usage_date >= DATE '2026-10-14'
GROUP BY usage_date
