-- uses: budget_status
SELECT *, ((credits_used_mtd * 10000000)::BIGINT // credit_quota::BIGINT * 0.00001)::DECIMAL(20, 1)
    AS pct_of_budget_used
FROM (
    SELECT ifnull(b.workload, 'All') AS workload, count(*) AS warehouse_count,
        sum(credit_quota)::DECIMAL(20, 2) AS credit_quota, sum(lifetime)::DECIMAL(28, 6) AS total_credits,
        sum(credits_used_mtd)::DECIMAL(28, 6) AS credits_used_mtd
    FROM budget_status b
    JOIN (SELECT warehouse_name, sum(credits) AS lifetime FROM budgeted_metering GROUP BY ALL) USING (warehouse_name)
    GROUP BY ROLLUP (b.workload)
    HAVING count(*) > 0
)
