-- uses: trimmed_prompts
SELECT DISTINCT ON (conversation_id) conversation_id, user_name, left(prompt, 80) AS title, created_at, updated_at
FROM trimmed_prompts
JOIN (SELECT conversation_id, max(created_at) AS updated_at FROM chat_messages GROUP BY ALL) USING (conversation_id)
WHERE is_usable
ORDER BY created_at, message_id
