-- uses: budgeted_metering
SELECT warehouse_name, workload, credit_quota,
    sum(if(month >= DATE '2026-10-01', credits, 0))::DECIMAL(28, 6) AS credits_used_mtd,
    greatest(credit_quota - credits_used_mtd, 0)::DECIMAL(28, 6) AS credits_remaining,
    ((credits_used_mtd * 10000000)::BIGINT // credit_quota::BIGINT * 0.00001)::DECIMAL(20, 1) AS pct_of_budget_used,
    if(pct_of_budget_used < 80, 'Healthy', if(pct_of_budget_used < 100, 'Warning', 'Critical')) AS budget_status,
    CASE WHEN pct_of_budget_used < 50 THEN 'good' WHEN pct_of_budget_used < 75 THEN 'warn'
        WHEN pct_of_budget_used < 100 THEN 'serious' ELSE 'crit' END AS dashboard_band
FROM budgeted_metering
GROUP BY warehouse_name, workload, credit_quota
