-- uses: all_compute_daily
WITH spend AS (
    SELECT 'platform' AS scope, usage_date, credits, NULL AS requests FROM all_compute_daily
    UNION ALL
    SELECT 'chatbot', timezone('UTC', start_time)::DATE, credits, 1 FROM ai_service_log WHERE log_name = 'agent'
)
SELECT scope, month, strftime(month, '%B %Y') AS month_label, month = DATE '2026-10-01' AS is_current,
    sum(ifnull(credits, 0))::DECIMAL(28, 6) AS actual_credits, actual_credits::DOUBLE * 2.85 AS actual_usd,
    actual_credits::DOUBLE * if(is_current, 31 / 21, 1) AS estimated_credits, estimated_credits * 2.85 AS estimated_usd,
    sum(requests)::BIGINT AS request_count
FROM (SELECT *, date_trunc('month', usage_date)::DATE AS month FROM spend)
GROUP BY scope, month
