SELECT warehouse_name, workload, quota::DECIMAL(10, 2) AS credit_quota, start_time, ifnull(credits_used, 0) AS credits,
    date_trunc('month', timezone('UTC', start_time))::DATE AS month
FROM warehouse_metering
JOIN (
    VALUES ('RETAIL_LOAD_', 'Ingestion', 10), ('RETAIL_TRANSFORM_', 'dbt transforms', 15),
        ('RETAIL_BI_', 'Reporting / BI', 15), ('RETAIL_CI_', 'CI/CD', 10)
) rules(prefix, workload, quota) ON starts_with(warehouse_name, prefix)
