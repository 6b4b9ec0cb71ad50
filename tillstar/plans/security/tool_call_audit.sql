SELECT row_number() OVER (ORDER BY start_time DESC, tool_name, user_name, role_name, status)::INT AS position,
    start_time, tool_name, user_name, role_name, status
FROM ai_service_log
WHERE log_name = 'tool_call'
QUALIFY position <= 100
