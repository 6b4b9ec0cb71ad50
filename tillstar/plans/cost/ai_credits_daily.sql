WITH conformed AS (
    SELECT 'Cortex Code CLI' AS source, start_time, credits, user_name AS principal, tokens, 1 AS request_count
    FROM ai_service_log WHERE log_name = 'cli'
    UNION ALL BY NAME
    SELECT 'LLM function (COMPLETE etc.)' AS source, start_time, credits, model_name, tokens, 1 AS request_count
    FROM ai_service_log WHERE log_name = 'functions'
    UNION ALL BY NAME
    SELECT 'Cortex Analyst' AS source, start_time, credits, user_name AS principal, request_count
    FROM ai_service_log WHERE log_name = 'analyst'
    UNION ALL BY NAME
    SELECT 'Cortex Search' AS source, start_time, credits, model_name, tokens,
        format('{}.{}.{}', database_name, schema_name, service_name) AS principal
    FROM ai_service_log WHERE log_name = 'search'
)
SELECT source, principal, model_name, timezone('UTC', start_time)::DATE AS usage_date,
    sum(credits)::DECIMAL(28, 6) AS credits, sum(tokens)::BIGINT AS tokens, sum(request_count)::BIGINT AS request_count
FROM conformed
GROUP BY ALL
