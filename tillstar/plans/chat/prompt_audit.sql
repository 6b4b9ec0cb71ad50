-- uses: trimmed_prompts
SELECT message_id, conversation_id, length(prompt)::INT AS prompt_chars,
    least(40, count(*) FILTER (is_usable) OVER earlier)::INT AS accepted_before,
    CASE WHEN accepted_before = 40 THEN 'over_limit' WHEN is_usable THEN 'accepted'
        WHEN prompt = '' THEN 'blank' ELSE 'too_long' END AS verdict
FROM trimmed_prompts
WINDOW earlier AS (
    PARTITION BY conversation_id ORDER BY created_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
