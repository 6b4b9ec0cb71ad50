-- uses: described_transactions
SELECT ifnull(tier, 'Walk-in') AS segment, count(*) AS transactions, avg(net_sales_amount) AS avg_basket,
    count(DISTINCT customer_id) AS distinct_customers,
    transactions / nullif(distinct_customers, 0) / (max(days) / 30) AS visits_per_30d
FROM described_transactions
GROUP BY segment
