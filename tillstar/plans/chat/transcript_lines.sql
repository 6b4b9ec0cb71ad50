SELECT conversation_id, row_number() OVER (PARTITION BY conversation_id ORDER BY created_at, message_id) AS position,
    role,
    if(role = 'assistant', regexp_replace(content, '(?s)^.*?(\*\*Minimum Viable Truth)', '\1'), content) AS content
FROM chat_messages
