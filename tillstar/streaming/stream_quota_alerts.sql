-- uses: budgeted_metering
SELECT warehouse_name, month, sum(credits)::DECIMAL(28, 6) AS credits_used, max(start_time) AS last_metered_at,
    CASE WHEN credits_used >= 1.1 * credit_quota THEN 'SUSPEND_IMMEDIATE'
        WHEN credits_used >= credit_quota THEN 'SUSPEND'
        WHEN credits_used >= 0.75 * credit_quota THEN 'NOTIFY' ELSE 'NONE' END AS action
FROM budgeted_metering
GROUP BY warehouse_name, month, credit_quota
