-- uses: warehouse_credits_daily, budget_status
SELECT workload, usage_date, sum(credits_used)::DECIMAL(28, 6) AS total_credits
FROM warehouse_credits_daily LEFT JOIN budget_status USING (warehouse_name)
GROUP BY ALL
