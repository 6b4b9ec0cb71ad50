-- uses: conversation_index
SELECT user_name, row_number() OVER (PARTITION BY user_name ORDER BY updated_at DESC, conversation_id)::INT AS position,
    conversation_id, title, updated_at
FROM conversation_index
QUALIFY position <= 50
