-- uses: ai_credits_daily
SELECT source, sum(ifnull(credits, 0))::DECIMAL(28, 6) AS credits, sum(ifnull(tokens, 0))::BIGINT AS tokens,
    sum(ifnull(request_count, 0))::BIGINT AS requests, source IN ('Cortex Analyst', 'Cortex Search') AS is_chatbot_tool
FROM ai_credits_daily
GROUP BY source
