-- uses: fact_sales_transaction, described_transactions
SELECT month,
    CASE customer_key WHEN '-2' THEN 'Walk-in' WHEN '-1' THEN 'Unknown' ELSE version.tier END AS tier_at_purchase,
    ifnull(t.tier, 'Walk-in') AS current_tier,
    count(*) AS transactions, sum(f.net_sales_amount)::DECIMAL(18, 2) AS net_sales,
    sum(f.item_count)::BIGINT AS items_sold
FROM fact_sales_transaction f
JOIN dim_customer_scd version USING (customer_key)
JOIN described_transactions t USING (transaction_id)
WHERE transaction_date_key <> -1
GROUP BY ALL
