-- uses: queries_by_grain
SELECT grain, warehouse_name, role_name, day AS query_date, count(*) AS query_count,
    sum(execution_time) / 3600000 AS execution_hours,
    sum(credits_used_cloud_services)::DECIMAL(28, 6) AS cloud_services_credits
FROM queries_by_grain
GROUP BY ALL
