SELECT warehouse_name, timezone('UTC', start_time)::DATE AS usage_date, sum(COLUMNS('^credits_used'))::DECIMAL(28, 6)
FROM warehouse_metering
WHERE starts_with(warehouse_name, 'RETAIL_')
GROUP BY ALL
