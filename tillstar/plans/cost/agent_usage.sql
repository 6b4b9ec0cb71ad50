SELECT CASE grouping(user_name, usage_date) WHEN 0 THEN 'user_day' WHEN 1 THEN 'user' ELSE 'total' END AS grain,
    user_name, usage_date, count(*) AS request_count, count(DISTINCT [user_name]) AS distinct_callers,
    coalesce(sum(spent), if(grain = 'user_day', NULL, 0))::DECIMAL(28, 6) AS credits,
    coalesce(sum(used), if(grain = 'user_day', NULL, 0))::BIGINT AS tokens,
    if(request_count = 0, 0, credits::DOUBLE * 2.85 / request_count) AS usd_per_request
FROM (
    SELECT user_name, timezone('UTC', start_time)::DATE AS usage_date, credits AS spent, tokens AS used
    FROM ai_service_log WHERE log_name = 'agent'
)
GROUP BY ROLLUP (user_name, usage_date)
