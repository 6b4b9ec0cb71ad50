-- uses: budgeted_metering
SELECT DISTINCT ON (warehouse_name, month, threshold_pct)
    warehouse_name, month, threshold_pct, action, start_time AS crossed_at, spend::DECIMAL(28, 6) AS credits_at_crossing
FROM (
    SELECT *, sum(credits) OVER (PARTITION BY warehouse_name, month ORDER BY start_time) AS spend
    FROM budgeted_metering
)
JOIN (VALUES (75, 'NOTIFY'), (100, 'SUSPEND'), (110, 'SUSPEND_IMMEDIATE')) thresholds(threshold_pct, action)
    ON spend * 100 >= credit_quota * threshold_pct
ORDER BY start_time
