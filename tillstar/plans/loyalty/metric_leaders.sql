-- uses: described_transactions, workload_credit_metrics
WITH contenders(question, label, metric_value) AS (
    SELECT 'region_sales', region, sum(net_sales_amount)::DOUBLE FROM described_transactions GROUP BY region
    UNION ALL SELECT 'tier_basket', tier, avg(net_sales_amount) FROM described_transactions GROUP BY tier
    UNION ALL SELECT 'format_basket', format, avg(net_sales_amount) FROM described_transactions GROUP BY format
    UNION ALL SELECT 'workload_budget', nullif(workload, 'All'), pct_of_budget_used FROM workload_credit_metrics
    UNION ALL SELECT 'least_credits', nullif(workload, 'All'), credits_used_mtd FROM workload_credit_metrics
)
SELECT DISTINCT ON (question) *
FROM contenders
WHERE label IS NOT NULL
ORDER BY if(question = 'least_credits', metric_value, -metric_value), label
