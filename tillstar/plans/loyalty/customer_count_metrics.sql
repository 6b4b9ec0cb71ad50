-- uses: bronze_customers
SELECT tier, home_store_id, date_trunc('month', signup_date)::DATE AS signup_month, count(*) AS customer_count
FROM bronze_customers
GROUP BY ALL
