-- uses: described_transactions
-- The true numbers that approx_loyalty_reach estimates.
SELECT CASE WHEN store_id IS NOT NULL THEN 'store' WHEN region IS NOT NULL THEN 'region' ELSE 'chain' END AS level,
    store_id, region, month, count(*) AS visits, count(DISTINCT customer_id) AS customers
FROM described_transactions
WHERE customer_id IS NOT NULL
GROUP BY GROUPING SETS ((store_id), (region), ()), ROLLUP (month)
HAVING visits > 0
